"""Preparation of language-model training data: one module per operation, each over whole tables."""
