"""Operators that turn raw text collections into language-model training data.

Every operator takes a DataFrame and column names and returns a DataFrame.
Text work runs in Arrow batches on the executors; grouping, joining and
sorting are Spark's.
"""
