"""Nested order documents: building, intake, sync and search."""
