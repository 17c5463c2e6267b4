"""Operators that prepare text and embeddings for training language models.

Each module holds one operator on DataFrames with its own parameters, and one
thin query of ``(spark, base_dir)`` that applies it to a whole stored table.
"""
