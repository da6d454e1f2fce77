"""Preparing text for language-model training: filtering, deduplication, mixing, tokens and packing."""
