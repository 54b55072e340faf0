"""Structured Streaming jobs. Every query writes through a checkpoint, so a
restart resumes where it stopped without losing or repeating input."""
