"""Operators that prepare large text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and optionally ``lang``, ``source``) and the job that applies it to the tables of
a data folder.
"""
