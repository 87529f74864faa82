"""Plans for the monitor's metrics and panels."""
