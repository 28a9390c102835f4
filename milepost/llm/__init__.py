"""Corpus preparation for LLM training: filtering, deduplication, tokenization and search.

Nothing else in the library depends on this package.
"""
