"""Operators that prepare text corpora for training language models.

Every module holds one operator over plain DataFrames (documents,
conversations, benchmark items); ``queries`` binds them to a folder of
Parquet tables. The rest of the library does not depend on this package.
"""
