"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents (or pages);
``queries`` applies them to the tables of a folder.
"""
