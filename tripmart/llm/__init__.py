"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (`doc_id`, `text`, and whatever other
columns there are) or of web addresses and returns a DataFrame. A missing text counts
as an empty one, and columns an operator does not name are never read.
"""
