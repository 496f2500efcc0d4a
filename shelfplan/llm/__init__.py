"""Preparing text and vectors for language-model training: filters, deduplication, mixing and packing."""
