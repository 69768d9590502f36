"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (or vectors, or chat
turns): toxicity scores, near-duplicate groups, repeated-passage removal,
benchmark decontamination, quality scores, token files, sequence packing,
sharding, vector search and chat formatting. ``queries`` applies them to the
tables of one data folder.
"""
