"""Operators that prepare text corpora, web pages and embeddings for model
training. Each module holds one operator and the named query that applies it to
a tables folder."""
