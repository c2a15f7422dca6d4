"""Structured Streaming: keyed state functions and the streaming jobs."""
