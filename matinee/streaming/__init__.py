"""Structured Streaming jobs. Each takes a warehouse and an input stream and returns the started query.

A ``live`` job triggers every two seconds until it is stopped; otherwise it processes the available input
and terminates. Either way it resumes from its checkpoint, and its result is independent of batch boundaries
and arrival order. Late data is always accepted, so no job sets a watermark on its input.
"""
