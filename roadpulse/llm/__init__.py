"""Operators that prepare text, embeddings and web archives as training data for language models.

Each operator is a DataFrame transform; `queries` applies them to a directory of tables.
"""
