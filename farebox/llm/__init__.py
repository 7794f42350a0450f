"""Operators that turn a document table into training data: dedup, filters, mixing, packing, search."""
