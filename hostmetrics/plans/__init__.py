"""Batch jobs, organized by domain.

Jobs take DataFrames and, if they write output, a ``Table`` or a topic. Each domain's ``queries`` module runs them on a
directory of input tables and directs any writes to a new path in the cluster's shared directory.
"""
