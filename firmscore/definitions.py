"""Reference DuckDB SQL definitions for queries whose results can be specified exactly.

Each definition is in the `sql` folder next to the query's code. They are not optimised for scale,
so they serve as readable specifications and independent test oracles. A definition can reference
others in two ways:

    -- uses: clean_registry, code_book    includes those definitions as CTEs
    {clean_registry WHERE <condition>}    inlines that definition with `keyed_rows` filtered
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_FILTERED_TABLE_PATTERN = re.compile(r"\{(\w+) WHERE (.+)\}")


def build_definition_sql(name: str, condition: str | None = None) -> str:
    """Build the named definition as a single SQL statement over the input tables."""
    return prepend_definitions(_read_definition(name), condition)


def prepend_definitions(statement: str, condition: str | None = None) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_DIRECTIVE_PATTERN.findall(sql))):
            if name not in ctes:
                add_dependencies(_read_definition(name))
                ctes[name] = _read_definition(name)

    add_dependencies(statement)
    if condition:
        ctes["keyed_rows"] = (
            f"SELECT * FROM (\n{ctes['keyed_rows']}) WHERE {condition}\n"
        )
    ctes["result"] = _FILTERED_TABLE_PATTERN.sub(
        lambda match: f"({build_definition_sql(*match.groups())})", statement
    )
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def _read_definition(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no SQL definition named {name}")
