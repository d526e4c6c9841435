"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: quality and toxicity scores, removal of
benchmark passages, repeated lines and repeated passages, near-duplicate groups, page
filtering by url, licence detection, vector search and packing into training sequences.
``queries`` applies them to the tables of a folder. Nothing else in the package imports
this subpackage.
"""
