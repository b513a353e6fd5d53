"""Prepare text corpora and embeddings for training language models.

Document operators read `text`, and some also read `doc_id`, `lang` or `source`. Unless documented
otherwise, they return every input row, including duplicates, with its columns and the result
columns. A result replaces an input column of the same name; no other name is reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
