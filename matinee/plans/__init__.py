"""Batch jobs. Each reads tables from a warehouse, applies operators and publishes the result.

Jobs are configured through keyword arguments. Each job commits its writes atomically, so it can
safely be rerun after an interruption.
"""
