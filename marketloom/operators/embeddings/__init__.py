"""Query and user embeddings, and the user profiles used for clustering."""
