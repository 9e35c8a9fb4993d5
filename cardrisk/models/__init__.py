"""Train, persist, validate and explain fraud classifiers."""

from pyspark import cloudpickle

from cardrisk.models import bins, forest, growing

# Pickle these modules by value into task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(bins)
cloudpickle.register_pickle_by_value(forest)
cloudpickle.register_pickle_by_value(growing)
