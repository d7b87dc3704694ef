"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents (or vectors) and works on whole
texts over all rows; module docstrings say how each one scales and what it
does with nulls, empty texts and repeated rows.
"""
