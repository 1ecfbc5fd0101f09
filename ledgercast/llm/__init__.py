"""Preparing text and embeddings for language-model training, as Spark jobs."""
