"""Structured Streaming jobs over landing folders; see ``hearth.streaming.jobs``."""
