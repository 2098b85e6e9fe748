"""webtrail: web-analytics modelling of Google Analytics exports on Apache Spark.

The package turns nested, day-sharded GA4 event exports and GA3 (Universal
Analytics) session exports into analysis-ready tables and daily reports.

Layout:

- ``sources``   declared export schemas, readers, table writers and export checks
- ``functions`` column expressions (dates, shard windows, parameter values, keys)
- ``operators`` reusable DataFrame -> DataFrame reshapes (unnests, pivots, counts)
- ``plans``     the datasets themselves: staging models, reports, loads, analyses
- ``streaming`` live versions of a few reports over the intraday exports

Every model is a lazy ``DataFrame -> DataFrame`` function; I/O lives in the
``*_job`` functions, which read an export folder and write under the
session's checkpoint directory.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
