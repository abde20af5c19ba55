"""Operators that turn a document collection into language-model training data.

Each module holds one operator with its own general interface; ``queries`` applies them to stored
tables. Intermediate results that are read more than once go to the reliable checkpoint folder
(``spark.checkpoint.dir``), so a lost executor costs a reread, not the whole job.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks: executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
