"""Structured Streaming jobs over the message queue and order stream."""
