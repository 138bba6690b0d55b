"""Football data jobs on PySpark: ingestion, league reports, forecasts and a prediction game."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
