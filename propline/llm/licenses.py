"""License scans: text blocks that contain a license template.

Templates and text blocks are token sets, ordered by how rare a word is in the
whole corpus.  A block contains a template if it holds at least ``threshold`` of its
tokens.  Such a block must hold one of the template's rarest tokens, its prefix;
so only blocks with a prefix token are looked at.  Of those, the length filter
drops the ones with too few tokens, and the positional filter those where too
few are left behind the first common one; the rest are counted exactly.

Blocks are as long as two templates and overlap by half, so that a template's
text lies in one block wherever it begins.  Short phrases must also stand
word by word in the block.  Templates are a parameter of at most
``MOST_TEMPLATE_WORDS`` words in all, so every worker holds them.

Defined results: a NULL text is read as an empty one, without words and labels;
repeated documents are scanned each for itself.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propline.llm.rows import annotate, values
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MOST_TEMPLATE_WORDS = 100_000


class Template(NamedTuple):
    label: str
    text: str
    threshold: float = 0.8
    phrase: bool = False  # its words must stand consecutively
    base: bool = False


TEMPLATES = [
    Template("gpl", "gnu general public license", 1.0, True, True),
    Template("apache", "apache license", 1.0, True, True),
    Template("cc-by", "cc by", 1.0, True, True),
    Template("mit", "mit license", 1.0, True, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
    Template("cc-by-sa", "cc by sa", 1.0, True),
    Template("lgpl", "gnu lesser general public license", 1.0, True),
    Template("mpl", "mozilla public license", 1.0, True),
    Template("bsd", "bsd license", 1.0, True),
    Template("all-rights-reserved", "all rights reserved", 1.0, True),
    # The opening sentences by which these licenses are declared.
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the software without restriction"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                       "with the License"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                    "is hereby granted"),
]

MATCH = [("label", pa.string(), T.StringType()), ("start", pa.int64(), T.LongType()), ("end", pa.int64(), T.LongType()),
         ("containment", pa.float64(), T.DoubleType()), ("base", pa.bool_(), T.BooleanType())]
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField(
    "matches", T.ArrayType(T.StructType([T.StructField(name, kind) for name, _, kind in MATCH])))])
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([(n, kind) for n, kind, _ in MATCH])))])


def words_of(text: str | bytes | None) -> list[bytes]:
    text = text.encode() if isinstance(text, str) else text
    return WORD.findall(text.lower()) if text else []


def corpus_order(docs: DataFrame, text_col: str, vocabulary: list[bytes]) -> list[bytes]:
    """The vocabulary, rarest words of all documents first."""
    number = {w: i for i, w in enumerate(vocabulary)}

    def count(batches):
        total = np.zeros(len(number) + 1, np.int64)
        for batch in batches:
            for text in values(batch.column(0)):
                ids = np.array([number.get(w, -1) for w in words_of(text)], np.int64) + 1
                total += np.bincount(ids, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(number)), pa.int32()), pa.array(total[1:])], ["word", "n"])

    counted = (docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "word int, n bigint")
               .groupBy("word").agg(F.sum("n").alias("n")))
    n = dict(map(tuple, counted.collect()))  # a row per template word
    return sorted(vocabulary, key=lambda w: (n.get(number[w], 0), w))


class Scan:
    def __init__(self, templates: list[Template], order: list[bytes]):
        self.rank = {w: i + 1 for i, w in enumerate(order)}
        self.templates = templates
        self.words = [np.array([self.rank[w] for w in words_of(t.text)]) for t in templates]
        self.tokens = [np.unique(w) for w in self.words]
        self.needed = [math.ceil(t.threshold * len(k) - 1e-9) for t, k in zip(templates, self.tokens)]
        self.stride = max(map(len, self.words), default=1)
        self.users: dict[int, list[int]] = {}
        for i, tokens in enumerate(self.tokens):
            for token in tokens[:len(tokens) - self.needed[i] + 1].tolist():
                self.users.setdefault(token, []).append(i)
        self.in_prefix = np.isin(np.arange(len(order) + 1), list(self.users))

    def scan(self, text: bytes | None) -> dict:
        words = words_of(text)
        ids = np.fromiter((self.rank.get(w, 0) for w in words), np.int64, len(words))
        own = np.flatnonzero(self.in_prefix[ids]) // self.stride
        matches = []
        for block in np.unique(np.concatenate([own, np.maximum(own - 1, 0)])).tolist():
            matches += self.block(ids, block * self.stride)
        return {"n_words": len(words), "matches": matches}

    def block(self, ids: np.ndarray, start: int):
        part = ids[start:start + 2 * self.stride]
        tokens = np.unique(part[part > 0])
        done = set()
        for at in np.flatnonzero(self.in_prefix[tokens]).tolist():
            for i in self.users[int(tokens[at])]:
                if i in done:
                    continue
                done.add(i)
                mine, needed = self.tokens[i], self.needed[i]
                behind = min(len(tokens) - at, len(mine) - int(np.searchsorted(mine, tokens[at])))
                if len(tokens) < needed or behind < needed:
                    continue
                common = len(np.intersect1d(tokens, mine, assume_unique=True))
                if common >= needed:
                    yield from self.match(i, part, start, common / len(mine))

    def match(self, i: int, part: np.ndarray, start: int, containment: float):
        template, words = self.templates[i], self.words[i]
        row = {"label": template.label, "containment": containment, "base": template.base}
        if not template.phrase:
            yield row | {"start": start, "end": start + len(part)}
            return
        n = len(part) - len(words) + 1
        same = np.ones(max(n, 0), bool)
        for k, word in enumerate(words):
            same &= part[k:k + n] == word
        # Places in the second half belong to the next block.
        for at in np.flatnonzero(same[:self.stride]).tolist():
            yield row | {"start": start + at, "end": start + at + len(words)}


def scan_templates(docs: DataFrame, templates: list[Template] = TEMPLATES, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Rows as ``row`` beside ``found``: ``n_words`` and ``matches``, the blocks
    (for phrases the places) that contain a template, as word ranges."""
    checkpoint_dir(docs.sparkSession)
    vocabulary = sorted({w for t in templates for w in words_of(t.text)})
    if sum(len(words_of(t.text)) for t in templates) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"templates hold more than {MOST_TEMPLATE_WORDS} words; scan them in several runs")
    order = corpus_order(docs, text_col, vocabulary)

    def worker(pairs):
        scan = Scan(templates, order)
        for rows, texts in pairs:
            yield rows, pa.array([scan.scan(t) for t in values(texts)], FOUND_ARROW)
    return annotate(docs, text_col, list(docs.columns) if keep is None else keep, worker, FOUND)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, and where the four base phrases stand."""
    found = scan_templates(read_table(spark, root, "documents"), keep=["doc_id"])
    labels = "array_join(array_sort(array_distinct(transform({0}, m -> m.label))), ',')"
    return found.selectExpr("row.doc_id", "found.n_words", "found.matches", "filter(found.matches, m -> m.base) AS base") \
        .selectExpr("doc_id", "n_words", "CAST(size(base) AS BIGINT) AS n_base",
                    "array_min(transform(base, m -> m.start)) AS first_word",
                    "array_max(transform(base, m -> m.start)) AS last_word",
                    f"{labels.format('base')} AS base_labels", f"{labels.format('matches')} AS labels",
                    "coalesce(array_max(transform(matches, m -> m.containment)), 0D) AS score")
