"""NumPy kernels that tasks run on a single tile of bounded size. Spark builds and shuffles the tiles."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
