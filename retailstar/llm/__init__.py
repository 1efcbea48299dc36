"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Heavy per-text work runs in Arrow
batches inside Spark tasks; matching, grouping and shuffling are left to Spark.
"""
