"""salesloom: retail order analytics on Spark.

Profiles and cleanses raw order lines, models them as a star schema with
deterministic keys and integrity checks, answers filtered KPI, trend, top-k,
margin and loss reports, and trains, evaluates and batch-scores classifiers
that predict whether a transaction is profitable.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's Python functions by value when Spark sends them
    to Python workers, so vectorised UDFs run on executors where the package
    is not installed. A cluster that installs the package (or ships it with
    ``--py-files``) does not need this, and it does no harm there."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
