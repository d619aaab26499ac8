"""Catalog of queries by name, with reference SQL for those that return exact results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from snapwatch.queries import (
    checks,
    deliveries,
    diff,
    downloads,
    effects,
    estimates,
    jobs,
    lives,
    past_changes,
    storage,
    streams,
    uploads,
)
from snapwatch.schema import DATA_COLUMNS, DETAIL_COLUMNS, HEADER_COLUMNS

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    diff,
    deliveries,
    downloads,
    uploads,
    past_changes,
    checks,
    storage,
    lives,
    effects,
    jobs,
    streams,
    estimates,
)
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_COLUMN_LISTS = {
    "data_columns": ", ".join(DATA_COLUMNS),
    "data_names": str(list(DATA_COLUMNS)),
    "header_names": str(list(HEADER_COLUMNS)),
    "header_flags": ", ".join(
        f"count(if(field = '{name}', 1, NULL)) > 0 AS {name}_changed"
        for name in HEADER_COLUMNS
    ),
    "detail_counts": ", ".join(
        f"count(if(field = '{name}', 1, NULL)) AS {name}_cells"
        for name in DETAIL_COLUMNS
    ),
}


def all_queries() -> dict[str, Query]:
    """Return all query functions by name, ordered by topic."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    return _sql_file(name).is_file()


def load_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which runs over views of the input tables.

    The SQL is deliberately naive: it compares full row lists and generates all pairs, so it shares
    no optimizations with the Spark code tested against it. A file's `-- uses:` line declares the
    other files it depends on, which are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _sql_file(cte_name).read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name, re.sub(r"\$\{(\w+)\}", lambda m: _COLUMN_LISTS[m[1]], sql)
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _sql_file(name: str):
    return files("snapwatch.queries") / "sql" / f"{name}.sql"
