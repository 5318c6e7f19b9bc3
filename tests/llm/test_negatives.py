"""Hard negatives against a brute-force version, over small made-up vectors."""

import math
import random

import pytest

from propline.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, window int"


def brute(rows, every):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for i, v, label in whole:
        if i % every == 0:
            anchors[i] = min(anchors.get(i, (str(label), v)), (str(label), v))
    out = []
    for a, (own, q) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, str(label)) for i, v, label in whole if i != a)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fit = [s for s in scored if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fit)]
    return sorted(out)


def vectors(rng, n, width):
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        v = [c + rng.gauss(0, 1) for c in rng.choice(centres)]
        norm = math.sqrt(sum(x * x for x in v))
        rows.append((i, [x / norm for x in v], rng.randrange(3)))
    return rows


@pytest.mark.parametrize("chunk, block", [(1 << 18, 4096), (90, 7)])
def test_negatives_equal_brute_force(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(negatives, "CHUNK", chunk)
    monkeypatch.setattr(negatives, "BLOCK", block)
    rng = random.Random(chunk)
    rows = vectors(rng, 400, 40)
    rows += [(1000 + i, rows[5][1], i % 3) for i in range(60)]                       # one common vector, many ties
    rows += [rows[10], rows[10], rows[33], (2000, None, 1), (None, rows[0][1], 1), (2005, rows[0][1], None), (2010, [], 1),
             (2015, [None, 1.0], 1), (2020, [math.nan], 1), (2025, [math.inf], 2), (2030, [0.5, 0.5], 7), (2035, [0.0] * 40, 2),
             (2040, [1.0] * 45, 1)]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    frame = spark.createDataFrame(frame.collect(), SCHEMA)
    single = [(i, None if v is None else list(v), label) for i, v, label, *_ in frame.collect()]  # as 32-bit floats
    got = sorted(map(tuple, negatives.mine_negatives(frame, "id % 5 = 0").collect()))
    assert got == brute(single, 5) and len(got) > 500
    assert negatives.mine_negatives(frame.where("false")).count() == 0
    assert negatives.mine_negatives(frame.where("label = 0"), "id % 5 = 0").count() == 0
