"""Data layer for interactive dashboards: datasets, widgets, filters and click interactions. Does no rendering."""
