"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents or vectors; ``queries``
applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# The functions of this package that run in Spark's Python workers travel with the
# task, so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
