"""Operators that prepare text collections for training language models.

Each module holds one operator with a general interface; `jobs` applies them to the tables
`documents`, `pages`, `labels`, `benchmark` and `embeddings` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
