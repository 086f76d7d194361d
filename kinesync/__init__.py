"""kinesync: align time-stamped robot sensor messages into datasets on Spark.

The library turns a log of camera frames, arm poses, joint states and record
switches into aligned, rate-limited, numbered samples; stores them as Parquet;
exports CSV and BMP files; and runs rigid transforms and camera projection over
whole recordings. Every public function takes and returns DataFrames, so jobs
compose with ``DataFrame.transform``.
"""

__all__ = ["session", "tables"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package travel with the tasks that use them, so Python
# workers (and the driver-side runner of stateful streams) need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
