"""Structured Streaming jobs that keep tables current from file streams."""
