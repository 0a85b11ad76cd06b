"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` binds them to the
tables of a folder.
"""
