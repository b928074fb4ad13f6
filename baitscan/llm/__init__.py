"""Preparation of text corpora for language-model training.

Every module holds one operator over Spark DataFrames and the job that applies
it to a table of the data folder.
"""
