"""Data sources and sinks: input tables, collector files, the topic, and tables maintained by jobs."""
