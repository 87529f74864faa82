"""Column expressions for timestamps, latency, JSON parsing and the standard order measures."""
