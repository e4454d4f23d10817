"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and, below it, a job that applies it to the
tables of a data folder. Nothing outside this package imports it.
"""
