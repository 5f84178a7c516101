"""Preparation of text corpora for model training, as Spark jobs.

Each module holds one operator, with DataFrames in and out, and a ``*_job``
function that applies it to a tables folder. Nothing else in the library
depends on this subpackage.
"""
