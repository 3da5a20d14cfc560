"""A daily exchange-rate warehouse on Spark: documents, change feeds, star schema, marts and alerts."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
