"""Preparation of text corpora for training language models, on Spark.

Each module holds one operator on DataFrames: URL filtering, near-duplicate groups by
SimHash, web archives, chat formatting, quality rules, benchmark decontamination, toxicity
and quality classifiers, sequence packing, reproducible sharding, whitening of embeddings,
alignment of two tokenizers and licence scans. ``jobs`` binds them to a folder of tables.
"""
