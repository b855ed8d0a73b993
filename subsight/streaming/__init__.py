"""Structured Streaming jobs over the lifecycle event log and card payments."""
