"""Preparing text corpora for training language models.

Each module holds one operation over a table of documents, pages or vectors;
``queries`` applies them to a folder of tables. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so these need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
