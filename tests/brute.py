"""Plain-Python versions of the jobs' rules, for checking on small tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

FIELDS = ["id", "content", "sendTime", "sendTimePersian", "senderName", "senderUsername", "type"]
SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})", re.ASCII)
TAG = re.compile(r"#(\w+)")
TEHRAN = dt.timedelta(hours=3, minutes=30)


def rows(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()


def loads(raw):
    if raw is None:
        return None
    try:
        return json.loads(raw.decode("utf-8") if isinstance(raw, bytes) else raw)
    except (ValueError, UnicodeDecodeError):
        return None


def text(v):
    """A JSON value as the jobs show it: strings as is, others as JSON."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def event_time(s):
    if not isinstance(s, str) or not SHAPE.fullmatch(s):
        return None
    try:
        return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def tags(content):
    return None if content is None else TAG.findall(content)


def posts(base_dir: str) -> list[dict]:
    out = []
    for m in rows(base_dir, "enriched_topic"):
        v = loads(m["value"])
        if not isinstance(v, dict):
            continue
        post = {f: text(v.get(f)) for f in FIELDS}
        h = v.get("hashtags")
        post["hashtags"] = [text(x) for x in h] if isinstance(h, list) else None
        post.update(partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"])
        out.append(post)
    return out
