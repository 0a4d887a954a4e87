"""Operators that prepare text, vectors and web pages for language-model training.

Each module holds one operator on plain DataFrames, with a job ``job(spark, base)`` that
applies it to a whole table. Nothing outside this package imports it.
"""
