"""Operators that prepare text corpora for training: deduplication, filtering, mixing, packing, archives."""
