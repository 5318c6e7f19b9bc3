"""The latest list entry of each page against a brute-force version, over made-up places."""

import random

from propline.llm.url_filters import latest_listing


def test_latest_entry_of_the_longest_place(spark):
    rng = random.Random(3)
    host = lambda: ".".join(rng.choice(["a", "b", "", "shop"]) for _ in range(rng.randrange(1, 4)))
    path = lambda: "".join("/" + rng.choice(["x", "xy", ""]) for _ in range(rng.randrange(3))).rstrip("/")
    entries = [(host(), path(), rng.randrange(9), i) for i in range(150)] + [(None, "", 1, 900), ("a", None, 1, 901), ("a", "", None, 902)]
    pages = [(host(), path(), rng.randrange(9), "clash", i) for i in range(300)]
    pages += pages[:20] + [(None, "", 1, "", 1), ("a", None, 1, "", 2), ("a", "", None, "", 3), (None,) * 5]

    def found(h, p, day):
        hits = [(len(eh), len(ep), d, e) for eh, ep, d, e in entries if None not in (eh, ep, d, h, p, day) and d <= day
                and (h == eh or h.endswith("." + eh)) and (p == ep or p.startswith(ep + "/"))]
        return max(hits)[3] if hits else None

    captured = spark.createDataFrame(pages, "host string, path string, day int, above string, start int").repartition(3)
    listed = spark.createDataFrame(entries, "host string, path string, day int, entry int")
    key = lambda r: tuple((x is not None, x) for x in r)
    got = latest_listing(captured, listed)
    assert got.columns == ["host", "path", "day", "above", "start", "entry"]
    assert sorted(map(tuple, got.collect()), key=key) == sorted([(*p, found(*p[:3])) for p in pages], key=key)
    assert latest_listing(captured.where("false"), listed).count() == 0
    assert latest_listing(captured, listed.where("false")).where("entry IS NOT NULL").count() == 0
