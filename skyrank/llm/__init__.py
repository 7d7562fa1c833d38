"""Operators that prepare text corpora for language-model training.

Each module holds one operator over ordinary DataFrames together with the
function that runs it on a folder of tables.  Nothing outside this package
depends on it.
"""
