"""Corpus operators for language-model training data: filtering, deduplication, mixing, tokens."""
