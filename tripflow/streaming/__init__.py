"""Structured Streaming jobs: continuous loading and job status."""
