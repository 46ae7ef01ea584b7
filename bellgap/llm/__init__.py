"""Operators for preparing language model training data from a large document corpus.

Nothing else in the library imports this package. It follows these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Functions named `with_*` add columns and preserve all others. An existing column with the same
  name as an output column is overwritten. No other column names are reserved.
* Randomness is derived from hashes of the data, so task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
