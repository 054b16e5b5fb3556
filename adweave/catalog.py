"""Query registry: every ``*_query(spark, data_dir)`` function in the modules below, by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adweave.models import (
    inventory,
    markov,
    prices,
    propensity,
    recommendations,
    segments,
)
from adweave.plans import (
    attribution,
    audiences,
    audits,
    intake,
    jobs,
    reports,
    results,
    sketches,
    stewardship,
    upkeep,
)
from adweave.streaming import replays

_MODULES = (
    jobs,
    results,
    intake,
    replays,
    audits,
    upkeep,
    reports,
    audiences,
    attribution,
    sketches,
    stewardship,
    markov,
    propensity,
    prices,
    segments,
    recommendations,
    inventory,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name.removesuffix("_query"): function
    for module in _MODULES
    for name, function in vars(module).items()
    if name.endswith("_query")
}


def parameters(name: str) -> dict[str, object]:
    """Return a query's parameters and their defaults, excluding the session and data directory."""
    _, _, *extra_params = inspect.signature(QUERIES[name]).parameters.values()
    return {parameter.name: parameter.default for parameter in extra_params}


def get_query_description(name: str) -> str:
    """Return the first line of a query's docstring."""
    return QUERIES[name].__doc__.splitlines()[0]
