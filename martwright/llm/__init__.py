"""Preprocessing of text, web pages, embeddings and conversations for language model training.

Operators take and return DataFrames. They select only the columns they need, so extra input
columns never cause name collisions. Empty input produces an empty result.
"""
