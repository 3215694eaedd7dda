"""Structured Streaming jobs that update results incrementally and resume from checkpoints."""
