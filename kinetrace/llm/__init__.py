"""Cleaning, deduplication and tokenisation of text corpora for language-model training."""
