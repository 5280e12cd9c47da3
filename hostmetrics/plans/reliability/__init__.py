"""Outages and service levels: fleet reliability, and whether alert thresholds give enough lead time."""
