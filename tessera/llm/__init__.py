"""Preparation of text for training language models: filters, duplicates, formats, tokens."""
