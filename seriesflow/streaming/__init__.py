"""Named Structured Streaming queries."""
