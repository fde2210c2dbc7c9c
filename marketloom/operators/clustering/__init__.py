"""Clustering, nearest-neighbor search, quality metrics and projections for user profiles."""
