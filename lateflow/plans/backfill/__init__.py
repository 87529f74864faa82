"""Plans for the landing directory and its backfill."""
