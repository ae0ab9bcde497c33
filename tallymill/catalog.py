"""Registry of built-in queries by name. Each takes a SparkSession and an input directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import queries as jobs
from tallymill.learning import queries as learning
from tallymill.plans.sales import queries as sales
from tallymill.plans.trips import queries as trips
from tallymill.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sales, trips, jobs, streams, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
