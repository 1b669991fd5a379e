"""Structured Streaming jobs over arriving messages, sessions and label pairs."""
