"""Preparation of text corpora for language-model training: deduplication,
filtering, mixing, sharding and tokenized output."""
