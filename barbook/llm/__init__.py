"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames and the query that applies it to
a table folder: token counts, language identification, quality and toxicity
scores, near-duplicate classes, sequence packing, version fingerprints, source
mixing, secret scans and exact vector search. Nothing else in the library
depends on this package.
"""
