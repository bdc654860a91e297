"""Preparing text, conversations and embeddings for language-model training."""
