"""Structured Streaming loads of landed feed files that survive restarts."""
