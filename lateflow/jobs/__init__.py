"""Scheduled batch jobs that run against the stored tables."""
