"""Logical, temporary and materialized views, and their refresh strategies."""
