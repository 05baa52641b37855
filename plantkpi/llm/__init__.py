"""Text corpus preparation for language model training: filtering, deduplication, mixing and storage.

Each operator takes DataFrames and reads only the columns listed in its docstring, so other columns may
have any name. ``queries`` applies the operators to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Serialize functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
