"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file is an independent statement of the job of that
name over views named after the raw input tables (``fund_records``,
``nav_prices``, ``fault_plan``, ``regime_segments``, ``model_responses``).
Its first line, ``-- needs: a, b``, names shared fragments (``sql/a.sql``:
common table expressions such as the fund dimension or the panel) that are
placed in front of it.  The tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

FRAGMENTS = ["fund_dimension", "nav_panel", "rolling_features", "scoring_rows", "feed_calendar",
             "standardized_features"]


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def assemble(body_text: str, fragment_dir: Path = SQL_DIR) -> str:
    """Prefix a statement with the fragments its ``-- needs:`` line names."""
    first = body_text.splitlines()[0] if body_text else ""
    needs = []
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    body = _strip_comments(body_text).strip()
    ctes = [_strip_comments((fragment_dir / f"{n}.sql").read_text()).strip() for n in needs]
    starts_with_select = body.upper().startswith("SELECT")
    if not starts_with_select:
        ctes.append(body[:body.upper().rindex("\nSELECT")].strip())
        body = body[body.upper().rindex("\nSELECT"):].strip()
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def load(sql_dir: Path = SQL_DIR, fragment_dir: Path = SQL_DIR) -> dict[str, str]:
    """Every job statement under ``sql_dir``, assembled."""
    out = {}
    for path in sorted(sql_dir.glob("*.sql")):
        if path.stem in FRAGMENTS:
            continue
        out[path.stem] = assemble(path.read_text(), fragment_dir)
    return out


ORACLE_SQL: dict[str, str] = load()
