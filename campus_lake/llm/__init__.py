"""Operators that prepare text, pages and embeddings of a large corpus for language-model training."""
