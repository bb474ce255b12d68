"""Load the DuckDB SQL equivalents of the queries, written against the archive's tables."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether the query has a SQL equivalent.

    Estimates, samples and models have none because they have no exact result.
    """
    return any(_SQL_DIR.glob(f"*/{name}.sql"))


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its ``-- uses:`` dependencies inlined as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_dependencies(dependency.strip(), sql_by_name)
    sql_by_name.setdefault(name, sql)
