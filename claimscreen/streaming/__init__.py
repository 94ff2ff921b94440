"""Structured Streaming jobs over the claims feed and the submission files."""
