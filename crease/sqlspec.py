"""SQL statements of what the queries return, runnable in DuckDB.

Each statement reads the landed tables by their names (``matches_raw``,
``deliveries_raw``, ...) and recomputes one query from scratch, so tests
can compare the Spark job with an independent engine.  Statements for
report queries share one prelude that rebuilds the warehouse in SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PRELUDES = {"-- uses: warehouse": HERE / "warehouse_tables.sql",
            "-- uses: live": HERE / "streaming" / "live_tables.sql"}
SQL_DIRS = [HERE / "plans", HERE / "operators", HERE / "sources", HERE / "streaming"]


def statements() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    preludes = {marker: path.read_text() for marker, path in PRELUDES.items()}
    out = {}
    for folder in SQL_DIRS:
        for path in sorted(folder.glob("*.sql")):
            if path in PRELUDES.values():
                continue
            body = path.read_text().strip().rstrip(";")
            for marker, prelude in preludes.items():
                if body.startswith(marker):
                    body = prelude + "\n" + body
            out[path.stem] = body
    return out
