"""Structured Streaming jobs: archive extracts as they arrive, and keep the mart current."""
