"""Customer analytics on Spark.

Turns retail order lines into sales summaries, RFM segments, lifetime-value
forecasts (BG/NBD and Gamma-Gamma) and cohort retention.  Every operator is a
``DataFrame -> DataFrame`` transformation or a distributed model fit, so the
same code runs on a laptop and on a cluster.

Layout:

* ``sources``   readers and writers: order lines, the raw export feed, the
  model store, CSV/JSON/Parquet sinks.
* ``functions`` column expressions: calendar helpers, rounding, parsing,
  special functions and the BG/NBD / Gamma-Gamma formulas.
* ``operators`` the transformations: cleaning, profiling, sales, RFM,
  clustering, lifetime value, model fitting, cohorts, reporting, feed ingest.
* ``plans``     end-to-end jobs over a folder of tables, one per report.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    Vectorised UDFs and mapInPandas steps run functions from this package on
    the executors.  Pickling them by value means the executors need no
    installed copy; a cluster that installs the package (wheel or
    ``--py-files``) works the same way.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
