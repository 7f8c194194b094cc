"""Cleaning, deduplication, mixing and packing of text corpora for language-model training.

The functions that run inside Python tasks are shipped to executors by value, so executors need
only PySpark, pyarrow and NumPy, not this package.
"""

from runlens.functions.shipping import ship_by_value

ship_by_value(__name__)
