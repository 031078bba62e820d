"""Prepare a text corpus for language model training: filter, deduplicate, score and pack it.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Nothing else in the library
imports this package.
"""
