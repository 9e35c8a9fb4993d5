"""DataFrame transformations."""

from pyspark import cloudpickle

from cardrisk.operators import arrow_arrays, kd_tree

# Pickle these helpers into task closures so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(arrow_arrays)
cloudpickle.register_pickle_by_value(kd_tree)
