"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
thin ``*_of_tables`` query that applies it, with production parameters, to the
tables of a data folder.
"""
