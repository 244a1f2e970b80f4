"""Operators for preparing text corpora: deduplication, filtering, scoring, mixing and tokenization.

Every operator takes and returns DataFrames of documents (``doc_id``, ``text`` and any
further columns) and can be used on its own; each module also has one job that applies
its operator to the ``documents`` table of a folder.
"""
