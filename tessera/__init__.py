"""tessera: ratings, curve-fitting, scoring, time-series and text-classification jobs on Spark.

Every operator takes and returns DataFrames; nothing proportional to the input is
collected to the Spark driver.  Modules:

* ``tessera.sources``   - Parquet tables and CSV readers/writers.
* ``tessera.functions`` - column expressions (title parsing, epochs, tokens, hashing).
* ``tessera.operators`` - reusable relational, statistical and model-fitting operators.
* ``tessera.plans``     - the named jobs of each domain, as functions of (spark, data_dir).
* ``tessera.streaming`` - Structured Streaming jobs for ratings and tags.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (grouped pandas steps) are shipped with their code,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
