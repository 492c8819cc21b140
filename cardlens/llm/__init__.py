"""Operators for preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames: quality
scoring and rules, line and near-duplicate removal, benchmark
decontamination, main-text extraction from web pages, tokenization, token
counts, token files and balanced sharding.  ``queries`` applies each of
them to a folder of tables (``documents``, ``pages``, ``labels``,
``benchmark``) and returns one row per document or page.
"""
