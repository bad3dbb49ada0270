"""Spark pipelines that turn raw road-accident files into data lake tables, audits and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
