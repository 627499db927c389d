"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfstats.plans import (
    estimates,
    forecasts,
    history,
    listings,
    market,
    pricing,
    rankings,
    reports,
    sales,
    streams,
    tracking,
    watchlist,
)

Query = Callable[[SparkSession, str], DataFrame]

_COLLECTION_MODULES = (listings, tracking, watchlist)
_ANALYSIS_MODULES = (
    sales,
    rankings,
    reports,
    forecasts,
    history,
    pricing,
    market,
    estimates,
)


def get_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (*_COLLECTION_MODULES, *_ANALYSIS_MODULES, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
