"""Every ready-made query by name. Each takes a session and a folder of tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from kerbstone.analytics import queries as analytics
from kerbstone.integrity import queries as integrity
from kerbstone.learning import queries as learning
from kerbstone.loading import queries as loading
from kerbstone.maintenance import queries as maintenance
from kerbstone.monitoring import queries as monitoring
from kerbstone.plans import queries as plans
from kerbstone.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """The public functions that the modules themselves define."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    plans, analytics, learning, loading, streaming, monitoring, integrity, maintenance
)
