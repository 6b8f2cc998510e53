"""Batch jobs that compose sources, operators and models and persist the results."""
