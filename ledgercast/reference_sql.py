"""Reference SQL kept beside the jobs, used to check them against an independent engine.

Each ``.sql`` file states what one job returns over the landed tables, in plain
SQL that DuckDB runs with the tables registered under their own names. A file
may start with ``-- include: a b`` to share common table expressions (``a.sql``
and ``b.sql`` in this package) such as the current ledger.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FRAGMENTS = {
    "current_ledger": "sources/current_ledger.sql",
    "schedule_coded": "sources/schedule_coded.sql",
    "seasonal_forecast": "plans/seasonal_forecast.sql",
    "plan_history": "sources/plan_history.sql",
    "complete_history": "sources/complete_history.sql",
    "replayed_pairs": "plans/replayed_pairs.sql",
    "model_rows": "operators/model_rows.sql",
    "workbook_lines": "sources/workbook_lines.sql",
}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(relative: str) -> str:
    """Full SQL text of ``relative`` (a path inside the package) with its includes expanded."""
    text = (_ROOT / relative).read_text()
    lines = text.splitlines()
    includes: list[str] = []
    if lines and lines[0].startswith("-- include:"):
        includes = lines[0].split(":", 1)[1].split()
        lines = lines[1:]
    body = _strip_comments("\n".join(lines)).strip()
    if not includes:
        return body
    ctes = ",\n".join(_strip_comments((_ROOT / _FRAGMENTS[n]).read_text()).strip() for n in includes)
    return f"WITH {ctes}\n{body}"
