"""Operators that turn a corpus of documents into training data for language models.

See README.md in this directory for details. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
