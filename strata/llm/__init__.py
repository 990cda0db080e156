"""Operators for preparing text corpora: cleaning, de-duplication, scoring and tokenising.

Each module holds one operator with its own general interface and a thin query
over the ``documents`` (or ``embeddings``) table of a landing folder.
"""
