"""Preparation of text corpora for language-model training.

Operators take DataFrames of documents (``doc_id``, ``text`` and, where they
need it, ``lang`` or ``source``); ``queries`` applies each of them to the
landed tables of a folder.
"""
