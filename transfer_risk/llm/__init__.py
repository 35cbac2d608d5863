"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

All operators follow the same conventions. Each input row produces one output row unless the operator is a filter.
Null text is treated as empty. Ids may be null or non-unique: rows with the same id and content are duplicates
of one document and get the same result, while rows that share only an id are processed independently.
Other input columns pass through, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
