"""Structured Streaming jobs: incremental file load, first-arrival dedupe, running counts."""
