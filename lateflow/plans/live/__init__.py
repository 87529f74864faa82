"""Plans for the streaming queries that run alongside the consumer."""
