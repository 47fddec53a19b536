"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operation with a general interface and a
``run_<name>(spark, folder)`` function that applies it to the tables of a
folder.  Nothing else in the library imports this package.
"""
