"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
with its parameters as arguments, and a ready-to-run job of ``(spark,
folder)`` that applies it to a whole table of the folder.
"""
