"""Whole jobs and named queries, each a function of a session and a folder of tables."""
