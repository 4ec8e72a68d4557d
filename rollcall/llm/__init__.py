"""Operators that prepare text and vectors for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame,
and the job that applies it to a stored table.
"""
