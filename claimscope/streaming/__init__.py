"""Structured Streaming jobs over the delivered claim rows."""
