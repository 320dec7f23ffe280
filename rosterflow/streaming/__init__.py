"""Structured Streaming jobs.

All jobs are checkpointed and can recover from a stop or a failed batch at any point. None drops
late messages, and their results don't depend on micro-batch boundaries.

Jobs that take a data folder replay its archived topic. Each delegates to a function that accepts any
topic and schedule, for live use.
"""
