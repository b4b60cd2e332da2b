"""Preparation of text corpora for language-model training: extraction, filtering, deduplication,
tokenisation, storage and packing, each as functions over DataFrames.

Tables: ``documents(doc_id, text, lang, source, n_chars)`` and ``pages(page_id, url, html)``.
Nothing outside this subpackage depends on it.
"""
