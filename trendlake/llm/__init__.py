"""Corpus preparation for language models: quality, toxicity, duplicates, leaks, mixing, tokens.

Every operator takes and returns DataFrames. Texts are read whole; nothing here depends on the
number of partitions or on local disks, and intermediate tables live in the shared folder that the
session names in ``spark.checkpoint.dir``.
"""
