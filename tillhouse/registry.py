"""Registry of named queries for the CLI and notebooks."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import layers
from tillhouse.plans.audit import queries as audit
from tillhouse.plans.baskets import queries as baskets
from tillhouse.plans.conform import queries as conform
from tillhouse.plans.curate import queries as curate
from tillhouse.plans.estimates import queries as estimates
from tillhouse.plans.identity import queries as identity
from tillhouse.plans.ingest import queries as ingest
from tillhouse.plans.marts import queries as marts
from tillhouse.plans.models import queries as models
from tillhouse.plans.reports import queries as reports
from tillhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layers,
    ingest,
    conform,
    curate,
    marts,
    audit,
    reports,
    baskets,
    identity,
    estimates,
    models,
    streaming,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
