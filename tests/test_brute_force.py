"""Jobs checked against plain-Python versions of their rules on small tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tagstream.plans import feed, messages, rawtopic, trending
from tests import brute


def _utc(value):
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_enrich_posts_and_rejects_follow_python_json(spark, base):
    good, reasons = {}, {}
    for m in brute.rows(base, "raw_topic"):
        v = brute.loads(m["value"])
        key = (m["partition"], m["offset"])
        if not isinstance(v, dict):
            reasons[key] = "invalid_json"
        elif "raw-data" not in v:
            reasons[key] = "no_raw_data"
        elif not isinstance(v.get("content"), str):
            reasons[key] = "bad_content"
        elif not isinstance(v.get("id"), str):
            reasons[key] = "bad_id"
        else:
            good[key] = tuple(brute.text(v.get(f)) for f in brute.FIELDS) + (
                tuple(brute.tags(v["content"])),)
    got = {(r.partition, r.offset): tuple(r[f] for f in brute.FIELDS) + (tuple(r.hashtags),)
           for r in rawtopic.enrich_posts(spark, base).collect()}
    assert got == good
    rejects = {(r.partition, r.offset): r.reason
               for r in rawtopic.raw_record_rejects(spark, base).collect()}
    assert rejects == reasons


def _truthy(v):
    return bool(v)


def test_feed_ingest_and_rejects_follow_python_json(spark, base):
    good, bad = {}, {}
    required = ["id", "sendTime", "sendTimePersian", "senderName", "senderUsername", "type"]
    for page in brute.rows(base, "feed_pages"):
        if page["status"] != 200:
            continue
        body = brute.loads(page["body"])
        if not isinstance(body, dict) or not isinstance(body.get("items"), list):
            continue
        for i, item in enumerate(body["items"]):
            key = (page["page_id"], i)
            if not isinstance(item, dict):
                bad[key] = (None, "not_object")
            elif item.get("content") in (None, ""):
                bad[key] = (brute.text(item.get("id")), "empty_content")
            elif any(k not in item for k in required):
                bad[key] = (brute.text(item.get("id")), "missing_field")
            elif not isinstance(item["id"], str):
                bad[key] = (brute.text(item.get("id")), "bad_id")
            else:
                raw = {k: v for k, v in item.items() if not (k == "image" and _truthy(v))}
                good[key] = tuple(brute.text(item.get(f)) for f in brute.FIELDS) + (
                    json.dumps(raw, sort_keys=True),)
    got = {(r.page_id, r.item_index): tuple(r[f] for f in brute.FIELDS)
           + (json.dumps(json.loads(r.raw_data), sort_keys=True),)
           for r in feed.feed_ingest(spark, base).collect()}
    assert got == good
    rejects = {(r.page_id, r.item_index): (r.id, r.reason)
               for r in feed.feed_item_rejects(spark, base).collect()}
    assert rejects == bad


def test_trending_append_equals_per_message_watermark(spark, base):
    msgs = sorted(brute.posts(base), key=lambda p: (_utc(p["timestamp"]), p["partition"],
                                                    p["offset"]))
    delay = dt.timedelta(minutes=10)
    high, counts = None, Counter()
    for p in msgs:
        t = brute.event_time(p["sendTime"])
        late = t is not None and high is not None and t <= high - delay
        if t is not None and not late:
            start = dt.datetime.fromtimestamp(int(t.timestamp()) // 1800 * 1800, dt.timezone.utc)
            for tag in p["hashtags"] or []:
                counts[(start, tag)] += 1
                counts[(start - dt.timedelta(minutes=30), tag)] += 1
        if t is not None:
            high = t if high is None else max(high, t)
    final = high - delay
    want = {((s + brute.TEHRAN).replace(tzinfo=None), tag): n for (s, tag), n in counts.items()
            if n > 2 and s + dt.timedelta(hours=1) <= final}
    got = {(r.window_start, r.hashtag): r["count"]
           for r in trending.trending_hashtags_append(spark, base).collect()}
    assert got == want


def test_dedup_and_republished_match_python(spark, base):
    firsts, copies, contents = {}, Counter(), defaultdict(set)
    for p in brute.posts(base):
        if p["id"] is None:
            continue
        key = (_utc(p["timestamp"]), p["partition"], p["offset"])
        copies[p["id"]] += 1
        contents[p["id"]].add(p["content"])
        if p["id"] not in firsts or key < firsts[p["id"]][0]:
            firsts[p["id"]] = (key, p)
    want = {i: (f[1]["content"], f[0][0], copies[i], len(contents[i]))
            for i, f in firsts.items()}
    got = {r.id: (r.content, _utc(r.first_arrival), r.copies, r.versions)
           for r in messages.dedup_posts(spark, base).collect()}
    assert got == want


def test_send_time_shapes_match_python(spark, base):
    def shape(s):
        if s is None:
            return "missing"
        if brute.event_time(s) is not None:
            return "utc" if s.endswith("Z") else "offset"
        import re
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})\.\d+(Z|[+-]\d{2}:\d{2})", s,
                         re.ASCII)
        if m and brute.event_time(m.group(1) + m.group(2)) is not None:
            return "fractional"
        return "other"
    want = Counter(shape(p["sendTime"]) for p in brute.posts(base))
    got = {r.shape: r.messages for r in messages.send_time_shapes(spark, base).collect()}
    assert got == dict(want)


def test_hashtag_bursts_match_median_rule(spark, base):
    import math
    counts = [(r.window_start, r.hashtag, r["count"])
              for r in trending.hashtag_window_counts(spark, base).collect()]
    per_tag = defaultdict(list)
    for _, tag, n in counts:
        per_tag[tag].append(n)
    median = {t: sorted(v)[math.ceil(0.5 * len(v)) - 1] for t, v in per_tag.items()}
    want = {(w, t) for w, t, n in counts if n >= 10 and n >= 5 * median[t]}
    got = {(r.window_start, r.hashtag): r.typical_count
           for r in trending.hashtag_bursts(spark, base).collect()}
    assert set(got) == want
    assert all(got[k] == median[k[1]] for k in got)


def _pages(base):
    for page in brute.rows(base, "feed_pages"):
        body = brute.loads(page["body"]) if page["status"] == 200 else None
        items = body.get("items") if isinstance(body, dict) else None
        yield page, items if isinstance(items, list) else None


def test_feed_status_summary_matches_python(spark, base):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for page, items in _pages(base):
        day = (_utc(page["fetched_at"]) + brute.TEHRAN).date()
        row = want[day]
        row[0] += 1
        row[1] += page["status"] != 200
        row[2] += page["status"] == 200 and not items
        row[3] += len(items or [])
    got = {r.fetch_day: [r.pages, r.failed, r.empty, r.items]
           for r in feed.feed_status_summary(spark, base).collect()}
    assert got == dict(want)


def test_new_items_per_page_match_python(spark, base):
    ordered = sorted((p for p in _pages(base) if p[1] is not None),
                     key=lambda p: (_utc(p[0]["fetched_at"]), p[0]["page_id"]))
    seen, want = set(), {}
    for page, items in ordered:
        new = 0
        for item in items:
            if isinstance(item, dict) and item.get("id") is not None:
                key = brute.text(item["id"])
                if key not in seen:
                    seen.add(key)
                    new += 1
        want[page["page_id"]] = (len(items), new)
    got = {r.page_id: (r.items, r.new_items)
           for r in feed.feed_new_items_per_page(spark, base).collect()}
    assert got == want


def test_load_posts_follow_the_id_law(spark, base):
    from tagstream.plans import load

    archive = brute.rows(base, "archived_posts")
    stored = {r["id"] for r in brute.rows(base, "stored_posts")}
    by_id = defaultdict(set)
    for r in archive:
        if r["id"] is not None:
            by_id[r["id"]].add((r["content"], r["sendTimePersian"], r["senderUsername"],
                                r["type"], r["hashtags"]))
    got = load.load_posts(spark, base).collect()
    assert sorted(r.id for r in got) == sorted(set(by_id) - stored)
    assert all((r.content, r.sendTimePersian, r.senderUsername, r.type, r.hashtags)
               in by_id[r.id] for r in got)


def test_upsert_takes_latest_versions(spark, base):
    from tagstream.plans import load

    latest = {}
    for p in brute.posts(base):
        if p["id"] is None:
            continue
        key = (_utc(p["timestamp"]), p["partition"], p["offset"])
        if p["id"] not in latest or key > latest[p["id"]][0]:
            latest[p["id"]] = (key, p)
    want = {r["id"]: r["content"] for r in brute.rows(base, "stored_posts")}
    want.update({i: v[1]["content"] for i, v in latest.items()})
    got = {r.id: r.content for r in load.posts_upsert_latest(spark, base).collect()}
    assert got == want


def test_reconcile_matches_python(spark, base):
    raw = Counter()
    for m in brute.rows(base, "raw_topic"):
        v = brute.loads(m["value"])
        if (isinstance(v, dict) and "raw-data" in v and isinstance(v.get("id"), str)
                and isinstance(v.get("content"), str)):
            raw[v["id"]] += 1
    enriched = Counter(p["id"] for p in brute.posts(base) if p["id"] is not None)
    want = {i: ("raw_only", n) for i, n in raw.items() if i not in enriched}
    want.update({i: ("enriched_only", n) for i, n in enriched.items() if i not in raw})
    got = {r.id: (r.side, r.messages)
           for r in rawtopic.raw_enriched_reconcile(spark, base).collect()}
    assert got == want


def test_raw_field_inventory_matches_python(spark, base):
    want = defaultdict(lambda: [0, 0, 0])
    for m in brute.rows(base, "raw_topic"):
        v = brute.loads(m["value"])
        if isinstance(v, dict) and isinstance(v.get("raw-data"), dict):
            for k, x in v["raw-data"].items():
                want[k][0] += 1
                want[k][1] += x is None
                want[k][2] += isinstance(x, str)
    got = {r.field: [r.messages, r.null_values, r.string_values]
           for r in rawtopic.raw_field_inventory(spark, base).collect()}
    assert got == dict(want)


def test_enriched_decode_and_posts_view_match_python(spark, base):
    posts = {(p["partition"], p["offset"]): p for p in brute.posts(base)}
    decoded = {(r.partition, r.offset): r for r in messages.enriched_decode(spark, base).collect()}
    assert {k for k, r in decoded.items() if not r.malformed} == set(posts)
    for key, p in posts.items():
        r = decoded[key]
        assert [r[f] for f in brute.FIELDS] == [p[f] for f in brute.FIELDS]
        assert r.hashtags == p["hashtags"]
    view = {(r.partition, r.offset): r for r in messages.posts_view(spark, base).collect()}
    assert set(view) == set(posts)
    for key, p in posts.items():
        r, t = view[key], brute.event_time(p["sendTime"])
        assert (_utc(r.timestamp) if r.timestamp else None) == t
        assert r.persian_timestamp == ((t + brute.TEHRAN).replace(tzinfo=None) if t else None)
        s = p["sendTimePersian"]
        assert (r.persianYear, r.persianMonth, r.persianDay) == (
            (s[0:4], s[5:7], s[8:10]) if s is not None else (None, None, None))


def test_feed_page_items_match_python(spark, base):
    want = {}
    for page, items in _pages(base):
        for i, item in enumerate(items or []):
            want[(page["page_id"], i)] = item
    got = {(r.page_id, r.item_index): json.loads(r.item)
           for r in feed.feed_page_items(spark, base).collect()}
    assert got == want


def test_backfill_follows_the_id_law(spark, base):
    from tagstream.plans import load

    stored = {r["id"] for r in brute.rows(base, "stored_posts")}
    ingested = {r.id for r in feed.feed_ingest(spark, base).collect()}
    got = load.backfill_posts_from_pages(spark, base).collect()
    assert sorted(r.id for r in got) == sorted(ingested - stored)
    assert all(r.hashtags == ",".join(brute.tags(r.content)) for r in got)


def test_resume_matches_python(spark, base):
    latest = {}
    for c in brute.rows(base, "consumer_offsets"):
        if c["group_id"] != "tag-enricher":
            continue
        key = (c["topic"], c["partition"])
        rank = (_utc(c["commit_time"]), c["committed_offset"])
        if key not in latest or rank > latest[key]:
            latest[key] = rank
    want = {(m["partition"], m["offset"]) for m in brute.rows(base, "raw_topic")
            if (m["topic"], m["partition"]) not in latest
            or m["offset"] >= latest[(m["topic"], m["partition"])][1]}
    got = {(r.partition, r.offset) for r in rawtopic.raw_topic_resume(spark, base).collect()}
    assert got == want
