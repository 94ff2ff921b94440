"""Preparing text corpora for language-model training on Apache Spark.

Every module holds one operator over DataFrames and the job that applies it to
the tables of a folder.  Nothing else in the library imports this subpackage.
"""
