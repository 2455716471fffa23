"""Operators that turn raw text into training data for language models.

Unless documented otherwise, an operator returns every input row, including duplicates, with its
output columns added. Input columns that share a name with an output column are overwritten; all
others pass through regardless of name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
