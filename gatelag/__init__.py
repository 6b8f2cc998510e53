"""Spark jobs that clean airline on-time records and predict flight arrival delays."""

__version__ = "0.1.0"
