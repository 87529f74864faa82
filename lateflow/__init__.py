"""Ingest, correct and monitor a stream of retail orders with frequent late arrivals."""

__version__ = "0.1.0"
