"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Either may be null or
duplicated; each operator's docstring describes how it handles those cases. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value into task closures, so the package needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
