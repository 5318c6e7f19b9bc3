"""Personal data against a brute-force version.  All addresses and numbers are made up for the test."""

import random
import re

from propline.llm import personal_data

SCHEMA = "doc_id long, text string, kind string, pattern string, row int"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def brute(text):
    out = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, kind, m.end(), m[0]))
    return sorted(out)


def test_fixed_forms_equal_brute_force(spark):
    rng = random.Random(6)
    parts = [*"0123456789....--++@@@ ()  \nab_%é😀", "255", "256", "1.2.3.4", "000255", "4539 1488 0343 6467", "79927398713000", "+1 (017) 555-7713",
             "a.b@c.de", "@mail.example.com", " x "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += [None, "", "a" * 3000, "1" * 3000, "a@b" + ".c" * 20_000, "a@b.c " * 3000, "a@b.c@d.e+x@f.g", "+1((((((" * 999, *texts[:3]]
    frame = spark.createDataFrame([(i, t, "clash", "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(8)
    got = {r.id: r for r in personal_data.find_personal_data(frame).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == brute(text), repr(text)[:200]
        assert set(map(tuple, got[i].base)) <= set(map(tuple, got[i].spans))
    assert personal_data.find_personal_data(frame.where("false")).count() == 0
    long = spark.createDataFrame([(1, "a" * 500_000), (2, "1" * 500_000), (3, "x@y.z " * 20_000)], "doc_id long, text string")
    assert {r.id: len(r.base) for r in personal_data.find_personal_data(long).collect()} == {1: 0, 2: 0, 3: 20_000}


def test_only_texts_that_may_match_are_searched(spark):
    texts = spark.createDataFrame([("call 0800-111",), ("call me",), ("",), (None,)], "text string")
    found = {needs: [r.m for r in texts.selectExpr(f"{personal_data.matches('text', personal_data.IDENTIFIER, needs)} AS m").collect()]
             for needs in (personal_data.HAS_DIGIT, "contains({}, '@')")}
    searched, skipped = found.values()
    assert [[(m.start, m.end, m.text) for m in row] for row in searched] == [[(5, 13, "0800-111")], [], [], []]
    assert skipped == [[], [], [], []]


def test_patterns_find_unknown_identifiers(spark):
    rng = random.Random(7)
    number = lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"Please call me under {number()} today, or the cat." for _ in range(60)]
    texts += ["Do call me under 555-0143 at noon.", "My extension is 555-0143 now.", "the cat 12345 sat", "See chapter 12.345 under the table."]
    texts += [f"The cat {number()} sat. The cat sat; the cat ran; the cat ate." for _ in range(5)]   # no reliable pattern
    # A number known from one pattern makes another one reliable.
    texts += [f"call me under 0800-{i}{i}{i}{i}" for i in range(1, 6)] + [f"reach our desk: 0800-{i}{i}{i}{i}" for i in range(1, 6)]
    texts += ["reach our desk: 0800-9999"]
    frame = spark.createDataFrame([(i, t, "", "", 1) for i, t in enumerate(texts)], SCHEMA)
    added = {texts[r.id][s.start:s.end] for r in personal_data.find_personal_data(frame).collect() for s in r.spans if s not in r.base}
    assert added == {"555-0143", *[f"0800-{i}{i}{i}{i}" for i in (1, 2, 3, 4, 5, 9)]}
