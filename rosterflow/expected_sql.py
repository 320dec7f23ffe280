"""DuckDB reference queries that define the jobs' expected results independently of Spark.

Each is stored in a `.sql` file next to the code it describes. A first line of `-- uses: a, b` declares
dependencies on other statements, which it can then query as tables.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement called `name` exists."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build the SQL for `name`, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    body = _files()[name].read_text(encoding="utf-8")
    if body.startswith(_USES_DIRECTIVE):
        header, _, body = body.partition("\n")
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_ctes(dependency.strip(), ctes)
    ctes.setdefault(name, body)
