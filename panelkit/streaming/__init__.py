"""Structured Streaming pipelines over arriving readings and corrections."""
