"""Structured Streaming jobs over the scrape feed."""
