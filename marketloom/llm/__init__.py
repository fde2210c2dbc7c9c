"""Preparing training data for language models: filtering, deduplication, mixing and encoding."""
