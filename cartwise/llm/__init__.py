"""Preparing text corpora for language-model training.

Every operator takes Spark DataFrames and returns a DataFrame; nothing else in
the library imports this package.
"""
