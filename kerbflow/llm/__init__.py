"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text`` column,
plus ``lang`` and ``source`` where needed. Unless documented otherwise, an operator preserves all
input rows and columns and appends its output columns, overwriting any with the same name. All
columns are nullable, duplicate rows and ids are allowed, and empty input produces empty output.
Text is always processed in full, without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
