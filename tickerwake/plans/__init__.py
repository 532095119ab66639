"""Batch jobs that read the landed tables and write the job tables and report."""
