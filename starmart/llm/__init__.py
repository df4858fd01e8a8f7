"""Operators that turn raw documents and web pages into training data for language models.

All operators follow these conventions:

- An operator reads only the columns it specifies and is unaffected by extra columns.
- It returns one row per input row. Duplicate rows and duplicate or null ids are preserved.
- Null text is treated as an empty string, and text is never truncated.
- If it accepts ``keep``, those passthrough columns come first in the output. An output column replaces
  a passthrough column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
