"""Plans that audit and maintain the orders table."""
