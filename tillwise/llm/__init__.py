"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to a folder of tables. Documents are rows of ``doc_id`` and ``text``
(other columns are carried or ignored, as each operator says).
"""
