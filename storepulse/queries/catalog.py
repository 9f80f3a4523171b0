"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from storepulse.queries import (
    ads,
    alerts,
    deliveries,
    disorder,
    items,
    loading,
    logins,
    marketing,
    orders,
    pages,
    payments,
    predictions,
    traffic,
    users,
)

# The CLI lists queries in this module order.
_QUERY_MODULES = (
    items,
    pages,
    traffic,
    marketing,
    ads,
    logins,
    orders,
    payments,
    alerts,
    users,
    predictions,
    loading,
    disorder,
    deliveries,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
