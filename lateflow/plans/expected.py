"""Reference SQL defining each plan's expected result, run in DuckDB with the dataset's inputs as views.

It is written for clarity, not scale, and shares no logic with the Spark code. ``${name}`` is a
placeholder for the shared fragment ``fragments/name.sql``.
"""

from pathlib import Path
from string import Template

_PLANS = Path(__file__).parent
_FRAGMENTS = _PLANS / "fragments"


def load_expected_sql() -> dict[str, str]:
    """Load the full SQL statement for each plan that has an exact expected result, keyed by plan name."""
    return {
        path.stem: read_sql(path)
        for path in sorted(_PLANS.glob("*/*.sql"))
        if path.parent != _FRAGMENTS
    }


def read_sql(path: Path) -> str:
    """Read a SQL file and expand its fragment placeholders."""
    return expand_fragments(path.read_text(encoding="utf-8"))


def expand_fragments(sql: str) -> str:
    """Recursively expand the fragment placeholders in ``sql``."""
    template = Template(sql)
    return template.substitute(
        {
            name: read_sql(_FRAGMENTS / f"{name}.sql")
            for name in template.get_identifiers()
        }
    )
