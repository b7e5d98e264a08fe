"""Operators that prepare text corpora for training language models.

This subpackage depends on a few shared helpers and is not imported by the rest of the package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
