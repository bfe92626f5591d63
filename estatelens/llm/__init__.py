"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; :mod:`estatelens.llm.jobs`
applies them to the ``documents``, ``pages``, ``benchmark`` and ``embeddings``
tables. Nothing outside this package imports it.
"""
