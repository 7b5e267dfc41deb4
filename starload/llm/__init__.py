"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``starload.llm.queries`` applies them to
the corpus tables. Nothing else in the library imports this subpackage.
"""
