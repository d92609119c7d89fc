"""Price bars and technical indicators on Spark, with batch, incremental and streaming jobs."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
