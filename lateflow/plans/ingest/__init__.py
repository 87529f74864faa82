"""Plans that ingest orders from the topic into tables."""
