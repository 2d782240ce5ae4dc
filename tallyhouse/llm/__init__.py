"""Text corpus preparation for language model training: filter, deduplicate, scan, mix, shard and pack.

The operators take and return DataFrames. Those that add columns keep all input columns, except
that an added column replaces an input column of the same name. Null text is treated as empty.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
