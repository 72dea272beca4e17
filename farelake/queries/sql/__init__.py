"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

The statements favour simplicity over scalability. A ``-- uses: a, b`` directive on the first line
declares dependencies on other statements, whose results can then be referenced by name.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def statement(name: str) -> str:
    """Return the named SQL statement over a dataset's tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _text(name).partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency.strip())
                ),
                name,
            ]
        )
    )
