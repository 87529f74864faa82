"""Order sources and sinks: topics, the landing folder and versioned tables."""
