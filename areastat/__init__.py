"""Regional economic indicators on Spark.

The package turns saved public statistics (time-series responses, annual
employment counts, five-year survey estimates and GDP accounts) into yearly
indicator tables for counties, districts, states and the nation.  Every step is
a DataFrame transformation built from Spark's own functions, so Catalyst plans
the whole chain and the work is spread over the cluster.

Sub-packages:

* ``functions`` - column expressions (value parsing, rounding, percent change).
* ``sources``   - declared schemas, table readers, raw-file decoders and sinks.
* ``operators`` - reusable DataFrame operators (current vintages, lags,
  district aggregates, strict pivots, null-safe joins).
* ``plans``     - the jobs: one function ``(spark, data_dir, ...)`` per result.
* ``streaming`` - Structured Streaming upkeep of current values.
"""

__version__ = "0.1.0"
