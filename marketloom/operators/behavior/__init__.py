"""User, query and product analytics derived from search sessions."""
