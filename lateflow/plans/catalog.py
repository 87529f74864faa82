"""Registry of all plans, keyed by name."""

from lateflow.plans.backfill import queries as backfill
from lateflow.plans.corrections import queries as corrections
from lateflow.plans.ingest import queries as ingest
from lateflow.plans.lateness import queries as lateness
from lateflow.plans.live import queries as live
from lateflow.plans.monitor import queries as monitor
from lateflow.plans.results import Plan
from lateflow.plans.upkeep import queries as upkeep


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in each ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (ingest, live, backfill, corrections, monitor, lateness, upkeep)
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }
