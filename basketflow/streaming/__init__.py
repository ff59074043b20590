"""Structured Streaming jobs: raw till files to clean files, clean files to the warehouse."""
