"""Fleet capacity analysis: host inventory, placement, sizing and peer comparison."""
