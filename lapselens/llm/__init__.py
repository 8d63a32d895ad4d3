"""Operators for preparing text corpora: cleaning, deduplication, safety, layout and packing."""
