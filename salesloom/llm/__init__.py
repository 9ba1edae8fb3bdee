"""Preparing text corpora for training language models: deduplication,
filtering, personal-data replacement, mixing and encoding of documents."""
