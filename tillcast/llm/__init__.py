"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
parquet tables of a data folder.
"""
