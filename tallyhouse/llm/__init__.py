"""Prepare a text corpus for language model training by filtering, deduplicating, scoring and packing documents.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns pass through unless
an operator outputs a column of the same name. ``jobs`` runs each operator on a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
