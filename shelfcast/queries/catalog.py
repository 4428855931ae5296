"""Registry of predefined queries by name, built from each query module's ``__all__``."""

from shelfcast.queries import (
    accuracy,
    dashboard,
    features,
    feeds,
    forecasts,
    inventory,
    loads,
    orders,
    planning,
    sales,
    streams,
)

QUERY_MODULES = (
    orders,
    loads,
    feeds,
    sales,
    features,
    forecasts,
    accuracy,
    inventory,
    dashboard,
    planning,
    streams,
)

QUERIES = {
    name: getattr(module, name) for module in QUERY_MODULES for name in module.__all__
}
