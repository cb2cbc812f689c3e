"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of texts.  Operators take a
DataFrame, read the text column they are told and return a DataFrame; the
functions ending in ``_table`` run them over the tables of a data folder.
Nothing else in the package depends on this subpackage.
"""
