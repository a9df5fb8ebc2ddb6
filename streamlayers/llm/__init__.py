"""Operators that prepare a text corpus for training language models.

They work on DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Operators
that add columns overwrite existing columns of the same name and pass all others through. Nothing
else in the library depends on this package.
"""
