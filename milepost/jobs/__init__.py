"""Batch jobs that read files or tables and write their results to an output directory."""
