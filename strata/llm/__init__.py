"""Preparing text corpora for training language models: filtering, deduplication, extraction and packing."""
