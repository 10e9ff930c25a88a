"""Preparation of text corpora and embeddings for language-model training:
quality and language scoring, near-duplicate removal, repeated-passage removal,
source mixing, licence scans, tokenization and token files, vector search.

Each module holds one operator with its general interface and, at its end, the
job ``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
