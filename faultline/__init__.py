"""faultline: labelled fault-detection datasets from engine sensor histories, built on Spark.

The package turns per-engine telemetry into a labelled, anomaly-scored dataset and splits it
by engine. Every operator takes and returns a ``DataFrame`` so the steps compose with
``DataFrame.transform``; the heavy lifting stays inside Spark's optimizer and code generator.

Sub-packages:

- ``functions``: column expressions (keyed random draws, missing-value tests, clipping).
- ``operators``: table operators (version resolution, series positions, fault injection,
  engine split, scaling, isolation forest, profiles and checks).
- ``sources``: parsers for landed text and CSV exports, and CSV writers.
- ``plans``: end-to-end jobs that read, transform, validate and write.
- ``streaming``: Structured Streaming jobs over the telemetry feed.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers receive this package's functions by value, so grouped-map and pandas UDFs
# run on executors where the package is not installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
