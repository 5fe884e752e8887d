"""Predefined jobs over a directory of the standard tables (see ``medlattice.sources.tables``).

Every plan is a function ``(spark, data_dir) -> DataFrame`` that binds a library job to those
tables. Plans that write data also take a ``folder`` for their outputs and counts, defaulting to a
new scratch directory whose path is logged. If a plan's result can be expressed in SQL, the adjacent
``<NAME>_SQL`` constant holds an unoptimized DuckDB reference query that the tests compare against.
"""

import importlib
import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "loads",
    "quality",
    "rankings",
    "profiles",
    "repurposing",
    "evidence",
    "learning",
    "streams",
    "query_steps",
)


@dataclass(frozen=True)
class Plan:
    """A plan function with its area, one-line description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    area: str
    purpose: str
    sql: str | None


def catalog() -> dict[str, Plan]:
    """Discover all plans and return them keyed by name."""
    plans = {}
    for area in AREAS:
        module = importlib.import_module(f"{__name__}.{area}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                purpose = inspect.getdoc(member).partition("\n")[0]
                sql = getattr(module, f"{name.upper()}_SQL", None)
                plans[name] = Plan(member, area, purpose, sql)
    return plans
