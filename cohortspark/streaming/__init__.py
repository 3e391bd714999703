"""Structured Streaming jobs over visit arrivals."""
