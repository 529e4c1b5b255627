"""Reference DuckDB SQL for each exact query. The tests compare the Spark results against it.

Each file declares its dependencies in a ``-- uses:`` line; shared statements are in ``parts``.
``flats over train_history`` means the statement ``flats`` with ``train_history`` in place of ``analog_pairs``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _build_statement(name: str, source: str = "analog_pairs") -> str:
    raw_sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    body = re.sub(r"\banalog_pairs\b", source, raw_sql)
    uses_match = _USES_PATTERN.search(raw_sql)
    if uses_match is None:
        return body
    ctes = {}
    for dependency in uses_match[1].split(", "):
        dependency_name, _, source_override = dependency.partition(" over ")
        if source_override:
            ctes[source_override] = _build_statement(source_override, source)
        ctes[dependency_name] = _build_statement(
            dependency_name, source_override or source
        )
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})\n"


def sql_statements() -> dict[str, str]:
    """Return self-contained SQL statements keyed by query name. They read from views named after the input tables."""
    return {
        path.stem: _build_statement(path.stem)
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }
