"""Operators for preparing language-model training text: deduplication,
quality, decontamination, tokenization, sharding and vector search."""
