"""Spark runtime utilities: scratch storage, size checks, threads and file tasks."""

from pyspark import cloudpickle

import cartload

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cartload)
