"""Ready-made queries. Each takes a session and the folder of an archive, and returns a DataFrame.

A query never changes that folder. Where it stands for a job, the job runs in full, but on a trial archive in
the shared scratch folder, and the query returns what the job did.

Next to most queries is a ``*_SQL`` constant that states the same result in DuckDB's SQL, over views named
after the tables. It is the plain definition that the tests hold the distributed version to.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def all_queries() -> list[Callable[..., DataFrame]]:
    """Every query in this package."""
    areas = [
        f"{__name__}.{module.name}"
        for module in pkgutil.iter_modules(__path__)
        if module.name != "common"
    ]
    return [
        function
        for area in areas
        for name, function in inspect.getmembers(
            import_module(area), inspect.isfunction
        )
        if function.__module__ == area and not name.startswith("_")
    ]


def sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """The SQL that states a query's result, if SQL can."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
