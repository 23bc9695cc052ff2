"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages, vectors or archive records;
``jobs`` applies them to the tables of a data folder.
"""
