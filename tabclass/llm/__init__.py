"""Operators that turn a document collection into language-model training data.

Every operator takes DataFrames and column names and returns a DataFrame;
the ``*_report`` functions beside them read a data folder and return one
digest row per document or piece.
"""
