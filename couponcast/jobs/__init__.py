"""Batch jobs that read tables and write their results to a directory. All are safe to interrupt and rerun."""
