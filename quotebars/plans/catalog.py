"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotebars.plans import (
    audits,
    bars,
    dashboard,
    feed,
    indicators,
    maintenance,
    market,
    models,
    quotes,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        feed,
        quotes,
        bars,
        dashboard,
        streams,
        maintenance,
        audits,
        indicators,
        market,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
