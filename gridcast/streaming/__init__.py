"""Structured Streaming jobs that incrementally update result tables as data arrives.

Readings can arrive days late and must still be included, so no job uses a watermark. Results depend
only on the rows processed so far, not on arrival order or micro-batch boundaries.
"""
