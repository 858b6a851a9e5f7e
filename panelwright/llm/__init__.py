"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``jobs`` applies them to the corpus tables.
Nothing outside this subpackage imports it.
"""
