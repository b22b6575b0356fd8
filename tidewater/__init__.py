"""tidewater: keyed stream analytics over sensor readings, text and event streams on Spark.

Every operator is a plain function from DataFrames to a DataFrame, written with the
DataFrame API so that Catalyst plans and Tungsten executes it. Streaming forms reuse the
same expressions through Structured Streaming.
"""

__version__ = "0.1.0"

# Code from this package that runs on executors (user readers and writers, per-task
# mappers, folds) is sent by value, so executors need not have the package installed.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
