"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the tables of an input folder. Unless an operator says otherwise, a null
text counts as empty, columns it does not name are left alone, and its result
does not depend on how the rows are partitioned.
"""
