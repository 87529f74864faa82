"""Read-only order analytics: monitoring panels, latency analysis, audits and models."""
