"""Look up queries and their reference SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage's `queries.py`, keyed by name."""
    queries = {}
    for path in sorted(_PLANS_DIR.glob("*/queries.py")):
        module = import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def has_statement(name: str) -> bool:
    return any(_PLANS_DIR.glob(f"*/{name}.sql"))


def load_statement(name: str) -> str:
    """Load the DuckDB statement in `<name>.sql`, with its `-- uses:` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            (path,) = _PLANS_DIR.glob(f"*/{cte_name}.sql")
            sql = path.read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
