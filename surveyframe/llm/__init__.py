"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and a thin job function of
``(spark, folder)`` that applies it to the whole table it is meant for.
"""
