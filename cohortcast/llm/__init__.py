"""Prepare a text corpus for language-model training: filter, deduplicate, redact, tokenize and pack it.

Every operator takes a DataFrame of documents with a ``text`` column, plus a ``doc_id`` where a unique key is needed.
Nothing else in the library depends on this package.
"""
