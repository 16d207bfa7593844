"""Operators that turn web pages, documents and embeddings into training data for language models."""
