"""Registry of named queries for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.plans import (
    feeds,
    live,
    profiles,
    reporting,
    scoring,
    screening,
    tuning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (screening, feeds, reporting, profiles, tuning, scoring, live)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
