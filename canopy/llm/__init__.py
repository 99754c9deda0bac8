"""Operators that prepare text corpora and embeddings for model training.

Nothing else in the library imports this package. Each module holds one operator with its
own interface; :mod:`canopy.llm.jobs` applies them to the tables of a corpus folder.
"""
