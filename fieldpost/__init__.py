"""Status reporting and report bursting for product-sample requests, on Apache Spark."""

import sys

from pyspark import cloudpickle

from fieldpost.session import build_session
from fieldpost.settings import Run

__all__ = ["Run", "build_session"]

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
