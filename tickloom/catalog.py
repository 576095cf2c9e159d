"""Registry of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import queries as analytics
from tickloom.audits import queries as audits
from tickloom.models import queries as models
from tickloom.plans import queries as plans
from tickloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, audits, analytics, models, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
