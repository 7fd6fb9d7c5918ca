"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents and, at its end, the job that
runs it over ``<root>/documents.parquet``. All of them keep whole texts and all rows.
"""
