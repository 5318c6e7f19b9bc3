"""Each operator against a brute-force version, a round trip or held-out
accuracy, over small rows that the tests make up, odd ones among them."""

import datetime
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from propline.llm import (decontamination, language, licenses, line_runs, mixing, quality, simhash, token_files, url_filters,
                          warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, `row` int"
WORDS = "the of and a river stone über naïve walks slowly under dark bright clouds while seven birds watch".split()


def text(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice("  \n.") + " " * (rng.random() < .1) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, NULLs in any column, empty and long texts."""
    rng = random.Random(5)
    docs = [(i, text(rng, rng.randrange(90)), rng.choice(["en", "de"]), f"s{i % 4}") for i in range(40)]
    docs += [(100 + i, docs[i][1], "en", "s1") for i in range(5)] + [docs[3], docs[3]]
    docs += [(200, None, None, None), (201, "", "en", None), (202, " \n\t ", None, "s0"), (None, "no id here at all", "en", "s2"),
             (203, "!!! ... ###", "en", "s1"), (204, text(rng, 30_000), "en", "s3"), (205, "x", "en", "s1")]
    return [(*d, len(d[1] or ""), "clash", 7) for d in docs]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_words(value):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower())


def check_phrases(rows, items, result):
    found = result.select("row.doc_id", "row.text", "found").collect()
    assert len(found) == len(rows)
    for doc_id, value, result in found:
        words, hit, names = ascii_words(value), set(), set()
        for item, phrase in items:
            phrase = ascii_words(phrase)
            for i in range(max(1, len(phrase) - 12) if phrase else 0):
                part = phrase[i:i + 13]
                for at in range(len(words) - len(part) + 1):
                    if words[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        names |= {str(item)} - {"None"}
        assert result.n_words == len(words) and result["items"] == sorted(names)
        assert {w for s in result.spans for w in range(s.start, s.end)} == hit


def test_phrases_are_found_where_they_stand(spark, rows, docs, empty, tmp_path, monkeypatch):
    source = next(r[1] for r in rows if len((r[1] or "").split()) > 40)
    items = [(1, " ".join(source.split()[3:25])), (2, "Birds watch"), (2, "under dark"), (3, None), (4, ""), (None, "seven")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    check_phrases(rows, items, decontamination.find_phrases(docs, benchmark))
    monkeypatch.setattr(decontamination, "PHRASE_BLOCK_BYTES", 60)  # several blocks, searched one after the other
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 1000)
    assert len(decontamination.write_phrases(benchmark.selectExpr("'a' AS item", "text").where("text != ''"), str(tmp_path), 13)) > 1
    check_phrases(rows, items, decontamination.find_phrases(docs, benchmark))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == len(rows)
    assert decontamination.drop_contaminated(empty, benchmark).count() == 0


def test_license_phrases_and_notices(spark, empty):
    notice = licenses.TEMPLATES[10].text
    texts = ["Apache\nLicense and MIT License, mit license", "mit der license", None, "", "word " * 500 + "GNU General Public License",
             "some words " * 90 + notice.replace("charge", "cost") + " more" * 300, "cc by-nc"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.found for r in licenses.scan_templates(frame).select("row.doc_id", "found").collect()}
    base = {i: sorted((m.label, m.start) for m in f.matches if m.base) for i, f in got.items()}
    assert base == {0: [("apache", 0), ("mit", 3), ("mit", 5)], 1: [], 2: [], 3: [], 4: [("gpl", 500)], 5: [], 6: [("cc-by", 0)]}
    assert {m.label for m in got[5].matches} == {"mit"} and 0.8 <= got[5].matches[0].containment < 1
    assert {m.label for m in got[6].matches} == {"cc-by", "cc-by-nc"} and got[2].n_words == 0
    assert licenses.scan_templates(empty).count() == 0


def test_language_of_held_out_documents(spark, docs, empty):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages(spark, tables)
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in found.where("held_out").join(known, "doc_id").collect()]
    assert len(right) > 100 and np.mean(right) > 0.95
    model = language.fit(docs)
    got = {r[0]: r[1] for r in language.predict(docs, model).select("row.doc_id", "found.lang").collect()}
    assert got[200] == got[201] == got[202] == got[203] == "und" and got[204] in ("en", "de")
    assert language.predict(docs, language.fit(empty)).where("found.lang != 'und'").count() == 0
    assert language.predict(empty, model).count() == 0


def test_repeated_line_runs(spark, empty):
    rng = random.Random(1)
    lines = ["a b", "c", "d e f g", "", "  ", "h i", "j k l m n", "o"]
    texts = {i: "\n".join(rng.choice(lines) if rng.random() < .5 else f"u{rng.randrange(40)} x"
                          for _ in range(rng.randrange(14))) for i in range(40)}
    texts |= {40 + i: texts[rng.randrange(40)] for i in range(8)} | {97: "a b\n" * 30, 98: "", 99: None}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).cache()
    got = {(r.doc_id, i) for r in line_runs.repeated_runs(frame, min_words=5).collect()
           for i in range(r.first_line, r.last_line + 1) if texts[r.doc_id].split("\n")[i].split()}
    seen, want = set(), set()
    for doc_id in sorted(texts):
        full = [(i, line) for i, line in enumerate((texts[doc_id] or "").split("\n")) if line.split()]
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(line for _, line in full[a:b + 1])
                if len(" ".join(run).split()) >= 5:
                    if run in seen:
                        want |= {(doc_id, i) for i, _ in full[a:b + 1]}
                    seen.add(run)
    assert got == want and len(want) > 50
    assert line_runs.repeated_runs(empty).count() == 0
    spans = defaultdict(set)
    for r in line_runs.repeated_runs(frame, min_words=5).collect():
        spans[r.doc_id].update(range(r.first_line, r.last_line + 1))
    left = {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in spans[i]) for i, t in texts.items()}
    whole = frame.selectExpr("doc_id", "text", "doc_id AS doc", "'clash' AS file", "1 AS `row`")
    kept = line_runs.drop_repeated_lines(whole, min_words=5)
    assert kept.columns == whole.columns and sorted(map(tuple, kept.collect())) == [(i, left[i], i, "clash", 1) for i in sorted(left)]
    again = frame.where("doc_id IN (1, 97)").union(frame.where("doc_id = 1"))  # of equal ids, one row keeps its lines
    assert len({r.text for r in line_runs.drop_repeated_lines(again, min_words=1).where("doc_id = 1").collect()}) == 2
    assert line_runs.drop_repeated_lines(empty).count() == 0


def test_quality_measures_and_thresholds(spark, rows, docs, empty):
    for _, value, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        full = [x for x in (value or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value or "")), len(full) - len(set(full)), len(repeated))
        assert quality.measure(None if value is None else value.encode())[:5] == want
    rng = random.Random(2)
    clean = [(i, " ".join(f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(60)), "en", "s", 0, "", 0) for i in range(300)]
    junk = [(1000 + i, t.upper().replace(" ", "!!! ## "), *rest) for i, t, *rest in clean[:20]]
    kept = quality.drop_low_quality(spark.createDataFrame(clean + junk, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == set(range(300)) and kept.columns == docs.columns
    assert quality.drop_low_quality(docs).where("doc_id IN (200, 201, 202, 203, 205)").count() == 0
    assert quality.drop_low_quality(empty).count() == 0


def test_junk_does_not_lift_its_own_limit(spark):
    """Sources of which two fifths are symbol-laden text, made up for the test."""
    rng = random.Random(3)
    sizes = {"small": 30, "below": 199, "at": 200, "above": 201, "large": 600}
    docs = []
    for source, size in sizes.items():
        for i in range(size):
            words = [f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(40)]
            value = "### ".join(words) if i < size * 2 // 5 else " ".join(words)
            docs.append((i, value, "en", source, len(value), "", 0))
    kept = quality.drop_low_quality(spark.createDataFrame(docs, SCHEMA)).select("source", "doc_id").collect()
    assert {tuple(r) for r in kept} == {(s, i) for s, n in sizes.items() for i in range(n * 2 // 5, n)}


def test_limits_follow_what_sources_usually_have(spark):
    """Text with many symbols and repeated lines, made up for the test: usual in every source of
    one language, junk in a single source of another."""
    rng = random.Random(8)
    docs = []
    for lang, source in [(lang, f"s{i}") for lang in ("usual", "rare") for i in range(5)]:
        for i in range(100):
            words = [f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(40)]
            odd = i < 40 and (lang == "usual" or source == "s0")
            value = " & ".join(words) if odd and i % 2 else " ".join(words) + "\nx" * 4 * odd
            docs.append((len(docs), value, lang, source, len(value), "junk" if odd and lang == "rare" else "", 0))
    kept = quality.drop_low_quality(spark.createDataFrame(docs, SCHEMA)).select("doc_id").collect()
    assert {r.doc_id for r in kept} == {d[0] for d in docs if d[5] != "junk"}


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "same", "same", None, "", "same", "x" * 100_000, "last"]
    url = ["http://a.example.com/x?q=1#top", None, "https://a.example.com/x?q=1", "no url", "", "HTTP://User@B.Example.com:80/",
           "http://b.example.com/", "http://c.example.com/\r\nWARC-Type: no"]
    pages = [(i, url[i], html[i]) for i in range(8)] + [(None, "http://d.example.com/", "same"), (1, url[1], "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path)
    index = warc.write_index(warc.write_archives(frame, folder), folder)
    got = warc.look_up(frame.select(warc.url_key(frame.url).alias("key")), index).collect()
    first = {}
    for page_id, _, value in pages:
        if page_id is not None:
            first[value or ""] = min(page_id, first.get(value or "", page_id))
    want = Counter((i, len((h or "").encode()), None if i == first[h or ""] else first[h or ""]) for i, _, h in pages)
    assert Counter((r.page_id, r.payload_bytes, r.refers_to) for r in got) == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    one = warc.look_up(frame.where("page_id = 6").select(warc.url_key(frame.url).alias("key")), index).collect()
    assert {r.page_id for r in one} == {5, 6}
    assert warc.write_index(warc.write_archives(frame.where("false"), folder), folder) == []


def test_near_duplicates_and_their_links(spark, rows, docs, empty):
    def bits(value):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (value or "").encode().lower())
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    small = [r for r in rows if len(r[1] or "") < 5000]
    for r in small:
        assert simhash.fingerprint(None if r[1] is None else r[1].encode()) == bits(r[1])
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(300):  # chains of neighbours, many of them in the same buckets
        value = rng.choice(prints[-60:])
        for _ in range(rng.choice([1, 2, 3, 4])):
            value ^= 1 << rng.randrange(64)
        prints.append(value)
    label = list(range(len(prints)))
    for _ in range(len(prints)):
        new = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if new == label:
            break
        label = new
    frame = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(frame).collect()} == dict(enumerate(label))
    links = simhash.near_links(frame.select("fingerprint").distinct(), chunk=16)  # buckets split into many pieces
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    signed = [r.fingerprint for r in frame.orderBy("doc_id").collect()]
    groups = defaultdict(set)
    for print_, i in zip(signed, label):
        groups[i].add(roots.get(print_, print_))
    assert all(len(g) == 1 for g in groups.values())
    kept = simhash.drop_near_duplicates(docs).collect()
    assert len({r.text for r in kept} - {None}) <= len(kept) < len(rows)
    assert [r.doc_id for r in kept].count(3) == 1 and not {r.doc_id for r in kept} & {100, 101, 202}
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_sources_reach_their_targets(spark, rows, docs, empty):
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in over} or share
        left -= sum(2 * sizes[s] for s in over)
        free = free - over if over else set()
    sized = docs.selectExpr("source", f"{mixing.N_WORDS.format('text')} AS size")
    got = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    assert got == pytest.approx(target)
    mix, dealt = mixing.mix_documents(docs, shard_col=None), mixing.mix_documents(docs)
    assert mix.columns == docs.columns and dealt.columns == [*docs.columns, "shard"]
    words = []
    for some in (dealt, mix):
        taken, own = Counter(), Counter()
        for r in some.collect():
            taken[r.source] += len(r.text.split())
            own[r.doc_id, r.source] += len(r.text.split())
            assert r.n_chars == len(r.text)
        for s in names:
            assert abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS
        words.append(own)
    assert words[0] == words[1]
    size = Counter()
    for r in rows:
        size[r[0], r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    assert all(n <= 2 * size[k] for k, n in own.items())
    assert sorted(map(str, dealt.collect())) == sorted(map(str, mixing.mix_documents(docs.repartition(7)).collect()))
    assert mixing.mix_documents(empty).count() == 0
    clash = mixing.mix_documents(docs.withColumn("shard", F.lit("own")))
    assert clash.columns == [*docs.columns, "shard"] and dict(clash.dtypes)["shard"] == "bigint"


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1001, 1024, 2046])
def test_blocks_are_drawn_in_pseudorandom_order(spark, size):
    sources = spark.createDataFrame([(0, size, 2 * size + size // 2), (1, size, size)], "number long, n_blocks long, n_draws long")
    drawn = mixing.draws(sources, 8).collect()
    order = [[r["index"] for r in sorted(drawn, key=lambda r: r.draw) if r.number == n] for n in (0, 1)]
    passes = [order[0][:size], order[0][size:2 * size], order[0][2 * size:], order[1]]
    assert all(sorted(p) == list(range(size)) for p in (passes[0], passes[1], passes[3])) and len(set(passes[2])) == size // 2
    if size > 1000:
        for p in passes:
            steps = Counter(b - a for a, b in zip(p, p[1:]))
            assert max(steps.values()) < 12  # no stretch of neighbours, no fixed distance
        assert len({tuple(p[:9]) for p in passes}) == 4


def test_pieces_go_to_the_shards_drawn(spark, rows, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    often = Counter(r[0] for r in rows)
    want = {r.doc_id: (r.taken, r.n_shards) for r in mixing.source_mix(spark, str(tmp_path)).collect() if r.taken}
    words, shards = Counter(), defaultdict(set)
    for r in mixing.mix_documents(docs).collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
        shards[r.doc_id].add(r.shard)
    once = [i for i in words.keys() | want.keys() if often[i] == 1]
    assert {i: (words[i], len(shards[i])) for i in once} == {i: want[i] for i in once}
    assert set().union(*shards.values()) == set(range(mixing.SHARDS))


def test_token_files_round_trip(spark, rows, docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    want, at = [], 0
    for doc_id, value, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(value or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    got = sorted((tuple(r)[:4] for r in token_files.encode_documents(docs).collect()), key=lambda r: r[1])
    assert got == want
    assert token_files.encode_documents(empty).count() == 0


def test_words_give_the_ids_of_the_whole_text(monkeypatch):
    """Made-up texts of letters, digits, marks and spaces of all kinds, with a cache that is often full."""
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    with open(token_files.default_tokenizer(), encoding="utf-8") as source:
        encoder = token_files.Encoder(source.read())
    rng = random.Random(4)
    parts = [*"aZéßªº²½ɏĀ0 9'_.#×÷", "  ", " \n", "\n", "\t", "\r", "'s", " 'll", "don't", "the", " walks", "x\u0085", "\x1c", "\u00a0",
             "\u00ad", "<|endoftext|>", "кот", "東京", "😀", "e\u0301"]
    values = ["".join(rng.choice(parts[:35] if i % 3 else parts) for _ in range(rng.randrange(1, 30))) for i in range(5000)]
    for value in values:
        assert encoder.encode(value).tobytes() == encoder.whole(value), repr(value)
    assert len(encoder.words) + len(encoder.words.older) < 250


@pytest.mark.parametrize("width", [1, 3, 16, 17, 31, 32])
def test_bit_packing(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == 16 * width * 8 and (token_files.unpack(packed, width, 1000) == ids).all()


def test_url_decisions_follow_the_list_of_the_day(spark):
    day = datetime.date
    entries = [("example.com", "block", day(2024, 1, 10)), ("example.com", "remove", day(2024, 3, 1)),
               ("example.com", "allow", day(2024, 3, 1)), ("shop.example.com/sale", "block", day(2024, 2, 1)),
               ("example.com", "block", day(2025, 7, 1)), (None, "block", day(2024, 1, 1)), ("example.org", "block", None),
               ("example.net/page?id=3", "block", day(2024, 1, 1)), ("example.net?u=a/", "block", day(2024, 1, 1))]
    asked = [("http://www.example.com/", day(2024, 1, 9), "none"), ("http://www.example.com/", day(2024, 1, 10), "block"),
             ("http://example.com", day(2024, 2, 29), "block"), ("http://example.com", day(2024, 3, 1), "allow"),
             ("https://shop.example.com/sale/1?x=2", day(2024, 5, 5), "block"), ("https://shop.example.com/sales", day(2024, 5, 5), "allow"),
             ("http://example.com", day(2025, 8, 1), "block"), ("http://notexample.com", day(2025, 8, 1), "none"),
             ("http://example.org", day(2025, 8, 1), "none"), (None, day(2025, 8, 1), "none"), ("http://example.com", None, "none"),
             ("http://example.com", day(2025, 8, 1), "block"), ("http://example.net/page?id=3#top", day(2024, 5, 5), "block"),
             ("http://example.net/page?id=4", day(2024, 5, 5), "none"), ("http://example.net/page", day(2024, 5, 5), "none"),
             ("http://example.net/?u=a/", day(2024, 5, 5), "block"), ("http://example.net/", day(2024, 5, 5), "none")]
    captures = spark.createDataFrame([(u, d, w, 1) for u, d, w in asked], "url string, fetched_at date, want string, key int")
    listed = spark.createDataFrame(entries, "pattern string, action string, listed_on date")
    got = url_filters.judge(captures, listed).collect()
    assert len(got) == len(asked) and all(r.decision == r.want for r in got), got
    assert url_filters.judge(captures.where("false"), listed).count() == 0
    assert url_filters.judge(captures, listed.where("false")).where("decision != 'none'").count() == 0


def test_contamination_digest(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clean = decontamination.benchmark_contamination(spark, tables).where("n_items = 0").first()
    assert clean.items_sha256 == hashlib.sha256(b"").hexdigest() and not clean.contaminated


def test_places_of_rows_outlast_other_splits(spark, docs, tmp_path):
    docs.repartition(2).write.parquet(str(tmp_path / "docs"))
    read = spark.read.parquet(str(tmp_path / "docs"))
    before = sorted(map(str, simhash.placed(read).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        assert sorted(map(str, simhash.placed(read).collect())) == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({(r.file, r.number) for r in simhash.placed(read).collect()}) == docs.count()
    kept = simhash.drop_near_duplicates(read)
    assert kept.columns == docs.columns and kept.count() == simhash.drop_near_duplicates(docs).count()
