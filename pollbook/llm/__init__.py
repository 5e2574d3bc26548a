"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Both columns may contain duplicates and nulls: null
text is treated as empty, and null IDs sort last. Nothing else in the library depends on this package.
"""
