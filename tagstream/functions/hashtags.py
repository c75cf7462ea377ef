"""Hashtag extraction and formatting.

A tag is the longest run of Unicode letters, Unicode numbers and ``_`` right
after a ``#``, matched left to right without overlap.  Spark's ``\\w`` is
ASCII-only and ``(?U)\\w`` also takes combining marks and the zero-width
non-joiner, so the classes are spelled out; a combining mark or a ZWNJ ends
a tag.  The match runs in the JVM (``regexp_extract_all``), inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag: '#' followed by letters, numbers or underscores (group 1 is the tag).
TAG_PATTERN = r"#([\p{L}\p{N}_]+)"


def extract_hashtags(content: Column) -> Column:
    """Tags of a text in order, repeats and case kept; ``[]`` when none.

    Null text gives null.
    """
    return F.regexp_extract_all(content, F.lit(TAG_PATTERN), 1)


def join_hashtags(tags: Column) -> Column:
    """Comma-joined tags: ``[]`` gives ``''`` and null stays null."""
    return F.array_join(tags, ",")
