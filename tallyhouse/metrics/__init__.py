"""Semantic layer for business metrics that are defined once and queried by name at any grain."""
