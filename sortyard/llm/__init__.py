"""Operators that turn a web crawl into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Nothing else
in the library depends on this subpackage.
"""
