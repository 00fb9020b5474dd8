"""Preparing text corpora for language-model training: duplicates, fingerprints, secrets, archives, mixing, packing.

Every operator takes DataFrames and keeps its intermediate tables in the
session's shared checkpoint folder.  ``queries`` applies them to a folder of
Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions by value, so a cluster needs no copy of this package on its workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
