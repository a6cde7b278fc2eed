"""Structured Streaming jobs over arriving encounter exports."""
