"""Usage metrics for dashboards: rollups, distributions and smoothed series."""
