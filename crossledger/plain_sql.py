"""Reference SQL for the jobs' results, written for DuckDB and used to test the jobs.

Each statement is stored in a ``.sql`` file next to the job it describes and reads the input tables
by name. The SQL is written for clarity rather than scalability. Two comment directives let
statements build on each other:

``-- uses: peer_groups, flow_pairs``
    Declares other statements that this one reads as tables.
``-- include: filled_in_time; cells=bop_cells; keys=series_code``
    Inlines the named file, substituting its ``{cells}`` and ``{keys}`` placeholders.
"""

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE = re.compile(r"^ *-- include: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Return the named statement as a complete query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_files())


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


@cache
def _read_sql(name: str) -> str:
    def expand_include(match: re.Match) -> str:
        template_name, *params = match[1].split("; ")
        return _read_sql(template_name).format_map(
            dict(param.split("=") for param in params)
        )

    return _INCLUDE.sub(expand_include, _files()[name].read_text(encoding="utf-8"))


@cache
def _resolve_dependencies(name: str) -> tuple[str, ...]:
    direct_deps = [
        dep for line in _USES.findall(_read_sql(name)) for dep in line.split(", ")
    ]
    return tuple(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
