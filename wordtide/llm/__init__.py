"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its task code is pickled by value and shipped with each job, so
executors need NumPy, pandas, PyArrow, ``regex`` and ``tokenizers`` installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
