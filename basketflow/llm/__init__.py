"""Operators for preparing training data for language models from a table of documents."""
