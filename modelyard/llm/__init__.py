"""Operators for preparing language-model training data: archives, filters, deduplication, packing and mixing."""
