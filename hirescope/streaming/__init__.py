"""Structured Streaming jobs: landing delivered files, upserting them, running counts."""
