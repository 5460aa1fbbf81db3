"""File layout optimization for stored tables: compaction, clustering and file statistics.

Rewrites operate on whole folders, selected from per-folder aggregates, so no file list is collected or stored.
"""
