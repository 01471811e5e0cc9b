"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a ``documents`` or ``pages`` DataFrame;
``queries`` applies them to a folder of Parquet tables.
"""
