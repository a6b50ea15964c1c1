"""Batch jobs that write to tables: loading, polling, publishing and maintenance."""
