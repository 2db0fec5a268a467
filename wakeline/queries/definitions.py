"""What the queries compute, stated as plain SQL for DuckDB with no regard for scale. Tests compare the two.

A file in `sql/` may select from other definitions, which it names in a first line `-- uses: a, b`.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def get_definition_sql(name: str) -> str:
    """The self-contained SQL of one definition, over views named after the input tables."""
    return inline_dependencies(_read_sql_file(name))


def list_definition_names() -> list[str]:
    """The names of all definitions, building blocks included."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__package__).joinpath("sql").iterdir()
    )


def inline_dependencies(sql: str) -> str:
    """Put the definitions that a statement uses, directly or not, in front of it."""
    used = ",\n".join(
        f"{name} AS (\n{_read_sql_file(name)})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {used}\nSELECT * FROM (\n{sql})" if used else sql


def _resolve_dependencies(sql: str) -> list[str]:
    first_line = sql.partition("\n")[0]
    direct = (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            name
            for used in direct
            for name in (*_resolve_dependencies(_read_sql_file(used)), used)
        )
    )


def _read_sql_file(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
