"""Preparing text corpora for language-model training.

Each module is one operator on a table of documents (doc_id, text, lang, source, n_chars) or web
pages; ``jobs`` runs them on a folder of tables.
"""
