"""One member holding a third of all events: results stay whole and equal a brute-force count."""

from __future__ import annotations

import random
from collections import Counter

from rankloom.operators.history import eligible, frequency_run


def test_hot_member_history_is_exact(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(6000):
        rows.append((1, rng.randrange(200)))                 # the hot member: a third of the rows
    for _ in range(12000):
        rows.append((rng.randrange(2, 400), rng.randrange(200)))
    events = spark.createDataFrame(rows, "user_id bigint, item_id bigint").repartition(7)
    targets = spark.createDataFrame([(u,) for u in range(0, 400, 2)] + [(1,)], "user_id bigint")
    active = spark.createDataFrame([(i,) for i in range(0, 200, 3)], "item_id bigint")
    got = frequency_run(eligible(events, targets, active), k=30).toPandas()

    keep_u = {u for u in range(0, 400, 2)} | {1}
    keep_i = set(range(0, 200, 3))
    counts = Counter((u, i) for u, i in rows if u in keep_u and i in keep_i)
    want = {}
    for (u, i), n in counts.items():
        want.setdefault(u, []).append((-n, i))
    for u, g in want.items():
        top = sorted(g)[:30]
        mine = got[got.user_id == u].sort_values("rank")
        assert list(mine.item_id) == [i for _, i in top]
        assert list(mine.score) == [float(-n) for n, _ in top]
    assert set(got.user_id) == set(want)
