"""Structured Streaming jobs over the payment and snapshot feeds."""
