"""Preparing text corpora for training language models.

Every operator takes and returns DataFrames; ``jobs`` applies them to a folder of tables.
"""
