"""Collocations against a brute-force version, over small made-up texts."""

import random
import re
from collections import Counter

import pytest

from propline.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, score int"
WORDS = "New york City the a of über naïve -- 'x' don't \x00   #".split(" ")


def brute(rows, longest, least, first):
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *p), a in frequent.items():
        longer = [b for (of, *q), b in frequent.items() if of == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if not any(100 * b >= 50 * a for b in longer):
            cut = min((10 ** 6 * a * a // (f[lang, *p[:k]] * f[lang, *p[k:]]), k) for k in range(1, len(p)))
            out.append((lang, -cut[0], -a, " ".join(p).encode(), f[lang, *p[:cut[1]]], f[lang, *p[cut[1]:]]))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= first:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("longest, part", [(3, 1 << 22), (3, 40), (4, 1 << 22), (2, 40)])
def test_collocations_equal_brute_force(spark, monkeypatch, longest, part):
    monkeypatch.setattr(collocations, "PART_BYTES", part)
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 5000 if part > 99 else 7)
    rng = random.Random(longest)
    rows = [(i, "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\t", ".", "\n", " , "]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de", None, "", "und"])) for i in range(150)]
    rows += [rows[3]] * 9 + [(900, None, "en"), (901, "", None), (902, "the " * 3000, "en"), (903, "..,", "fr"), (None, "a of a of", "en")]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, collocations.collocations(frame, longest=longest, least=5, first=40).collect()))
    assert got == brute(rows, longest, 5, 40) and len(got) > 60
    assert collocations.collocations(frame.where("false")).count() == 0
    assert collocations.collocations(frame.where("doc_id = 901")).count() == 0
