"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and a job
``job(spark, root)`` that applies it to a whole table.  Code that runs in
Python workers is shipped by value, so executors need not have this package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
