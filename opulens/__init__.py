"""opulens: Spark-native analytics for registers of very wealthy people.

The library cleans and profiles a list of people with a heavily skewed worth
measure, measures inequality, runs hypothesis tests, trains and evaluates
boosted-tree and k-means models, explains them, and scores requests in batch or
as a stream.  Every operator is a ``DataFrame -> DataFrame`` function or a
``pyspark.ml`` stage, so Catalyst plans the work and executors do it.

Layout:

- ``sources``    reading the raw tables, writing results and model bundles
- ``functions``  column expressions (parsing, stripping, derived features) and
                 scalar distribution tails used on aggregated rows
- ``operators``  table operators: cleaning, features, encoders, summaries,
                 inequality, hypothesis tests, splits, metrics, models
- ``plans``      named jobs over a data folder, each ``(spark, data_dir) -> DataFrame``
- ``streaming``  Structured Streaming validation and scoring of requests
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle the package's functions by value inside UDFs, so executors need
    not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()
