"""Text preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Other columns may have any name.
"""
