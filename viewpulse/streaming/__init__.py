"""Structured Streaming sources and the continuously updated statistics."""
