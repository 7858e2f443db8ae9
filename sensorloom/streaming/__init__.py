"""Structured Streaming jobs. They share expressions with their batch equivalents and write every row exactly once."""
