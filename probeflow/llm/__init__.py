"""Operators that prepare large text corpora for training language models.

Each module holds one operator: a general function over DataFrames, plus a
thin ``(spark, folder)`` query that applies it to a stored table.
"""
