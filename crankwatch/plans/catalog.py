"""Registry of named queries and the DuckDB reference SQL they are tested against."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from crankwatch.plans import (
    alarms,
    batch,
    data_quality,
    detection,
    health,
    learning,
    live,
    uploads,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        health,
        detection,
        data_quality,
        uploads,
        batch,
        alarms,
        live,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DIR = files("crankwatch.plans") / "sql"


def load_shared_ctes() -> str:
    """Load the DuckDB ``WITH`` clause shared by all reference statements."""
    return (_SQL_DIR / "shared_views.sql").read_text(encoding="utf-8")


def load_expected_sql() -> dict[str, str]:
    """Load the single-node reference SQL for each query that has one, keyed by query name."""
    shared_ctes = load_shared_ctes()
    sql_paths = {name: _SQL_DIR / f"{name}.sql" for name in QUERIES}
    return {
        name: f"{shared_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for name, path in sql_paths.items()
        if path.is_file()
    }
