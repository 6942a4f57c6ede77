"""Operators for language-model training data: scoring, scanning, filtering,
deduplicating and encoding whole document tables."""
