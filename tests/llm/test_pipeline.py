"""From raw documents to ids read back from the token files."""

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from propline.llm import token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_become_token_files(spark, tmp_path):
    """Made-up documents; a copy, a contaminated and a broken one are dropped on the way."""
    rng = random.Random(9)
    words = [f"{a}{b}" for a in "the river stone cloud walk seven birds".split() for b in ("", "s", "ing", "er", "o", "a")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(80), "en", f"s{i % 2}") for i in range(60)]
    item = text(20)
    docs += [(100, docs[0][1], "en", "s0"), (101, f"{item} {text(30)}", "en", "s1"), (102, "too short", "en", "s0"), (103, None, None, None)]
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= set(range(60)) and len({r.doc_id for r in rows}) > 30
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    own = {i: Counter(t.split()) for i, t, *_ in docs if t}
    found = Counter()
    for path in {r.path for r in rows}:
        for doc_id, _, ids in token_files.Reader(path).documents():
            assert ids[-1] == 0 and not Counter(tokenizer.decode(np.array(ids[:-1]).tolist()).split()) - own[doc_id]
            found[doc_id, len(ids)] += 1
    assert found == Counter((r.doc_id, r.n_tokens) for r in rows)
