"""Describe, name, report on and publish user segment assignments from any source."""
