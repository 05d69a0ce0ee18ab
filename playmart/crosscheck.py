"""Reference implementations of the Spark jobs in DuckDB SQL.

Each package's ``sql/<name>.sql`` files define one relation apiece, written for clarity rather than
scale. The tests validate the Spark jobs against them, and they are the quickest place to look up an exact rule.
They reference a dataset's five tables, and each other, by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# DuckDB cannot truncate text by bytes, so the ``cut(column, width)`` macro expands to try every prefix length.
_TRUNCATE_MACRO_PATTERN = re.compile(r"\bcut\(([\w.]+), (\w+)\)")
_TRUNCATE_MACRO_SQL = (
    r"CASE WHEN strlen(\1) > \2 "
    r"THEN left(\1, list_max([k FOR k IN range(\2 + 1) IF strlen(left(\1, k)) <= \2])) ELSE \1 END"
)


@cache
def relations() -> dict[str, str]:
    """Return each relation's SQL with macros expanded, keyed by relation name."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {
        file.stem: _TRUNCATE_MACRO_PATTERN.sub(
            _TRUNCATE_MACRO_SQL, file.read_text(encoding="utf-8")
        )
        for file in files
    }


def statement(name: str) -> str:
    """Build a self-contained query for the named relation."""
    return build_query_with_ctes(f"SELECT * FROM {name}")


def build_query_with_ctes(query: str) -> str:
    """Prepend a CTE for every relation the query depends on, in dependency order."""
    definitions = relations()
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in definitions and dependency not in ctes:
                add_dependencies(definitions[dependency])
                ctes[dependency] = f"{dependency} AS (\n{definitions[dependency]})"

    add_dependencies(query := _TRUNCATE_MACRO_PATTERN.sub(_TRUNCATE_MACRO_SQL, query))
    return (
        "WITH "
        + ",\n".join([*ctes.values(), f"result AS (\n{query}\n)"])
        + "\nSELECT * FROM result"
    )
