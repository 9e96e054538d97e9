"""Structured Streaming jobs. Each takes a streaming DataFrame and resumes from its checkpoint on restart."""
