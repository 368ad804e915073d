"""Structured Streaming jobs, restart-safe stores and the session operator."""
