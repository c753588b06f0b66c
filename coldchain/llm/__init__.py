"""Preparation of text corpora for model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) and the job that applies it to a whole table.
"""
