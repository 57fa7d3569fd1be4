"""Matinee: PySpark batch and streaming jobs for a movie recommendation service."""

__version__ = "0.1.0"
