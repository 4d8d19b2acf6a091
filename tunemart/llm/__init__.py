"""Prepare text corpora for language-model training: archiving, filtering, deduplication, tokenization and packing."""
