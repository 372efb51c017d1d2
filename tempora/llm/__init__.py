"""Operators for preparing language-model training text: filters, deduplication, tokenisation, packing."""
