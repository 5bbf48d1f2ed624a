"""Batch jobs that read stored inputs, write their outputs and return a report."""
