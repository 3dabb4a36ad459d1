"""Batch jobs that write their results to an ``output`` directory, by default a new one in the shared directory."""
