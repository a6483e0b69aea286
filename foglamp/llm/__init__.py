"""Operators that prepare large text corpora for training language models.

Each module holds one operator. Functions take and return DataFrames; a document is a row with an id and a text.
"""
