"""Plans that analyze and predict lateness."""
