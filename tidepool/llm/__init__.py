"""Preparation of text corpora for language-model training: deduplication, classification,
source mixing, tokenization and vector search, as Spark jobs over whole tables."""
