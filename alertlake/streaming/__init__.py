"""Structured Streaming jobs over landing areas.

Every job takes its landing path, a checkpoint path and an output path, and
a trigger: the one-minute processing-time trigger by default, or
``{"availableNow": True}`` to drain what has landed and stop.  Progress and
operator state live in the checkpoint, so a stopped job resumes where it
left off.
"""
