"""Corpus preparation for language-model training: filtering, deduplication,
mixing, packing, scoring, search and archiving of document collections.

Operators take and return DataFrames.  ``jobs`` binds them to a folder of
landed tables.
"""
