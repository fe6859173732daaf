"""Preparation of large text corpora for language-model training.

Each module holds one operation on a table of documents. The functions take a
DataFrame and return one; a thin query beside them reads the ``documents``
table under a root folder and applies the operation to all of it. Nothing else
in the library imports this package.
"""
