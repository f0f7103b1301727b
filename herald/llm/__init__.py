"""Corpus jobs for language-model training data: de-duplication, filtering, tokenising and sharding."""
