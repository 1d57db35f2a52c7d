"""Operators for preparing text corpora, pages and embeddings at scale.

Each module holds one operator that takes and returns DataFrames;
:mod:`cumulus.llm.jobs` runs them over the tables of a folder.
"""
