"""DuckDB reference queries that define the expected results of :mod:`lateflow.llm.queries`, where expressible in SQL."""

from pathlib import Path

REMOVED_LINES_SQL = (
    Path(__file__).with_name("removed_lines.sql").read_text(encoding="utf-8")
)
REMOVED_REPEATS_SQL = (
    Path(__file__).with_name("removed_repeats.sql").read_text(encoding="utf-8")
)
