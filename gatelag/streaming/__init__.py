"""Structured Streaming jobs that consume the takeoff feed, the report feed and the input directory.

Each job stores its checkpoint and tables in one directory. ``start`` starts or resumes it, and ``read`` returns
the current result, which is independent of batch boundaries, arrival order, duplicate deliveries and restarts.
"""
