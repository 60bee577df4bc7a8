"""Helpers for running Python on executors, which this library only does on whole Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def pickle_by_value(function: Callable) -> Callable:
    """Register the module of `function` to be pickled by value, so it is serialized with the task.

    Executors then need NumPy and PyArrow but not this package. `function` must not call its other modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def make_arrow_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as an Arrow UDF."""
    return F.arrow_udf(pickle_by_value(function), return_type)
