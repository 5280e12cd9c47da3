"""The stages of the monitoring pipeline, run individually to inspect their output on real data."""
