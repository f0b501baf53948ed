"""Operators that prepare text corpora for training language models.

Each module holds one operator: a plain function from DataFrames to DataFrames.
``jobs`` applies them to the tables of one folder.
"""
