"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames and column names.
``contracts`` applies the operators to the stored tables of one folder.
"""
