"""Preparation of text corpora for training: finding, cleaning, deduplicating and encoding."""
