"""ledgerline: merchant analytics and table upkeep on Spark DataFrames.

The package is a library of DataFrame and Column functions:

* ``functions``  Column-level helpers (text, dates, numbers, geography, JSON).
* ``operators``  DataFrame-level operators (filters, joins, windows, sampling,
  spatial and similarity joins, profiling, user-function wrappers).
* ``sources``    readers, writers and catalog upkeep.
* ``plans``      the end-to-end jobs (trade-area compliance, record linkage,
  feed loading, snapshots, events, prices, table upkeep), each exposed as a
  function of ``(spark, root)`` that reads the named tables under ``root``.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
