"""Registry of built-in queries, keyed by name."""

import inspect

from fxspark.queries import (
    co_movement,
    dashboard,
    data_quality,
    forecasts,
    loading,
    risk,
    statistics,
    streams,
)

QUERY_MODULES = (
    loading,
    data_quality,
    statistics,
    co_movement,
    dashboard,
    risk,
    forecasts,
    streams,
)

QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and name[0] != "_"
}
