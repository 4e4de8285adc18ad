"""Operators that prepare text, conversations and vectors for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of
tables. Functions that run inside tasks are shipped by value, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
