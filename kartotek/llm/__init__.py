"""Preparation of text corpora for training language models.

Each module is one operator over a table of documents (or web pages); the
queries in ``queries`` apply them to a folder of landed tables.  Nothing else
in the library imports this package.
"""
