"""Prepare text corpora for language model training: filtering, deduplication, mixing, tokenization and packing.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to the tables in a directory.
Unless documented otherwise, an operator:

- treats null text as an empty string and never truncates its input text;
- returns one row per input row, including duplicates, and no rows for an empty table;
- overwrites input columns that share a name with an output column, and is unaffected by other column names.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so task code ships with each job and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
