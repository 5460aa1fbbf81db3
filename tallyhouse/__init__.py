"""Business intelligence data jobs built on plain Apache Spark and Parquet.

Shared utilities are in ``functions``, ``operators``, ``plans`` and ``sources``. Every other package covers one
domain: its modules define DataFrame transformations, and its ``jobs`` module runs them on a directory of
source tables.
"""

__version__ = "0.1.0"
