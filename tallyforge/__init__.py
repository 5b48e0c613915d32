"""Common Spark analytics jobs: cleaning, reporting, forecasting, modelling and their streaming variants."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value into task closures so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
