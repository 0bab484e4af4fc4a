"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its UDFs are pickled by value, so executors
need NumPy, PyArrow and the tokenizer libraries installed, but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
