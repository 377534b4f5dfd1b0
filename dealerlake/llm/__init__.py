"""Preparation of text corpora for training: filtering, deduplication, mixing and tokenised output.

Every operator takes and returns DataFrames.  ``jobs`` applies each one to a
folder of tables.  Nothing outside this subpackage imports it.
"""
