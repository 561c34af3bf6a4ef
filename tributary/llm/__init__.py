"""Preparation of training data: dedup, filtering, mixing, archiving and search."""
