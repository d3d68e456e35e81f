"""Operators for preparing language-model training data: scoring, deduplication, mixing, packing.

The package's functions travel to Python workers by value, so a cluster needs only the usual
libraries (numpy, pyarrow, tokenizers, zstandard), not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
