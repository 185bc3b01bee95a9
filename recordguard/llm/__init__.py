"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` has
the jobs that apply most of them to the ``documents`` and ``embeddings`` tables.
"""
