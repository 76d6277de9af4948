"""Training-corpus operators: quality, deduplication, language, mixing, packing, sharding, search.

Every operator takes DataFrames and returns DataFrames.  Functions that take
``(spark, data_dir)`` apply an operator to the ``documents`` or ``embeddings``
table of a folder with its production parameters.
"""

import sys

from pyspark import cloudpickle

# Task functions of this package travel to the executors whole, so those need numpy and pyarrow but no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
