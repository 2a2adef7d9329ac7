"""Preparation of language-model training data: identification, deduplication, filtering, tokens and archives."""
