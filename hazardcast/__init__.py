"""Incident forecasting from workplace-safety event logs, on Apache Spark."""

import sys

from pyspark import cloudpickle

from hazardcast.session import build_session
from hazardcast.study import Study

__all__ = ["Study", "build_session"]
__version__ = "0.1.0"

# Serialize model code with each task, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
