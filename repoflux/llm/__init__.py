"""Operators that prepare text corpora, URLs and embeddings for model training."""
