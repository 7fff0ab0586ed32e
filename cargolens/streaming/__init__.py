"""Structured Streaming jobs over arriving valuation requests."""
