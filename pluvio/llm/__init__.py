"""Preparation of text corpora for language-model training.

Each module holds one operator from DataFrame to DataFrame; ``jobs`` applies
them to a folder of Parquet tables.  Operators select the columns they name
and ignore any others, so extra columns can never clash with their own.
"""
