"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface; :mod:`.queries` applies
them to the tables of a data folder. Nothing else in the library imports this
subpackage.

Functions that run in Python workers are pickled by value, so executors need
the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
