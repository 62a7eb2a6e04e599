"""Preparing text corpora for language-model training: scoring, de-duplication, mixing and formatting.

Every module holds one operator over a documents table (doc_id, text, ...) or a table of its
own, and a thin query of (spark, tables folder) that applies it to a whole table.
"""
