"""Operators for preparing text corpora at training scale."""
