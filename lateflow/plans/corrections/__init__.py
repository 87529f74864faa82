"""Plans that merge staged late records and report on their impact."""
