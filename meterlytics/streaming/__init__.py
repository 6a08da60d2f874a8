"""Structured Streaming jobs over the smart-meter feed."""
