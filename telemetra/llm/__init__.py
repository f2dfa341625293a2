"""Preparation of text corpora for language-model training: language, personal data, quality,
duplicates, mixing, packing, scoring and vector search."""
