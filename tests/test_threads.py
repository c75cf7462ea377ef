"""Chains of quotes against following them one by one."""

from __future__ import annotations

import random

from tagstream.plans.threads import roots


def test_roots_match_following_each_chain(spark):
    chance = random.Random(1)
    links = {f"c{i}": f"c{i + 1}" for i in range(70)}  # one long chain
    links |= {f"o{i}": f"o{(i + 1) % 5}" for i in range(5)} | {"into": "o3", "self": "self"}
    links |= {f"t{i}": f"t{chance.randrange(i)}" for i in range(1, 200)}
    links |= {f"hot{i}": "c0" for i in range(100)}
    wanted = {}
    for start in links:
        at, steps = start, 0
        while at in links and steps <= len(links):
            at, steps = links[at], steps + 1
        if at not in links:
            wanted[start] = (at, steps)
    table = spark.createDataFrame(list(links.items()), "id string, parent string")
    assert {row.id: (row.root, row.steps) for row in roots(table).collect()} == wanted
    assert roots(table.limit(0)).count() == 0
    circle = table.filter("id LIKE 'o%'")
    assert roots(circle).count() == 0
