"""Tables and reports maintained incrementally with Structured Streaming."""
