"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with its own general interface; ``jobs`` has the
``(spark, source_dir)`` functions that apply them to whole tables.
"""
