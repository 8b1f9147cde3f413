"""Election analytics on Spark.

Ranked results, invalid-ballot reports, Isolation Forest outlier detection,
integrity audits, change-feed merging and streaming dashboards over tables of
ballots, voters, candidates and areas.  Every operator takes and returns
DataFrames; the job layer in :mod:`ballotspark.plans` reads sources and writes
sinks.
"""

__version__ = "0.1.0"


def _ship_with_udfs() -> None:
    """Pickle this package's functions by value inside UDFs, so executors need not
    have it installed (the same effect as shipping it with ``--py-files``)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
