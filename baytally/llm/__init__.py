"""Text preprocessing for language model training: filtering, deduplication, search, tokenisation and layout.

Nothing else in the library imports this package. Its task code is pickled by value, so executors need numpy,
pyarrow, xxhash and tokenizers installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
