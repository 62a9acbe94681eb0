"""Structured Streaming jobs over intraday prints."""
