"""Operators that turn raw pages, documents and chats into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors need only its third-party dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
