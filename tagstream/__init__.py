"""tagstream: Spark jobs for a feed of short social posts.

The library cleans landed feed pages into canonical post records, extracts
Unicode hashtags, decodes the raw and enriched topics, derives event time,
Tehran wall-clock time and Persian calendar parts, and computes trending
hashtags, user activity and audit reports.  Every job is a DataFrame
transformation made of Spark built-ins, shared by batch and Structured
Streaming runs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
