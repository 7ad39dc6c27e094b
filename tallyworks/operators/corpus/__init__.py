"""Operators on text corpora: word statistics, TF-IDF, search, similarity and topic models."""
