"""Operators that turn crawled documents into training data for language models.

Unless documented otherwise, null texts are treated as empty strings, texts are processed in full,
empty input produces empty output, and an added column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
