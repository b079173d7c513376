"""Operators for preparing text corpora: tokens, privacy, toxicity, packing, copies and search."""
