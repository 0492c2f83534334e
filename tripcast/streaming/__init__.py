"""Structured Streaming jobs for validating and scoring."""
