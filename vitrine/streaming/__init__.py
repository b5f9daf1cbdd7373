"""Structured Streaming loads over landed files."""
