"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text`. Unless documented otherwise, null text is treated as an empty
string, ids may be null or duplicated, and empty input produces empty output. Reporting operators return one row
per input row and ignore other columns. Filters and transformations pass other columns through, except that an
input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
