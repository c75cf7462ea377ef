"""Sinks: tab-separated archives, the posts table and JDBC tables."""
