"""Licence notices in documents, found paragraph by paragraph.

A logistic regression over hashed one- and two-word features sorts each paragraph into a
licence family or none. It is trained by the driver on worded variations of the notices
below and on paragraphs of a bounded sample of the corpus; how sure it must be is set on
held-out paragraphs. A prediction counts only if the paragraph also shares enough words in
sequence with a notice of that family. A paragraph that is surely about a licence, but of no
family that can be confirmed, is reported as ``unknown`` if it is worded like a notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.llm.words import owners, runs, slices, split_words, to_batch, word_hashes

#: Notices as projects put them at the head of a file, by family.
NOTICES = {
    "MIT": ("mit license", "spdx-license-identifier: mit",
            "released under the mit license.", "licensed under the mit license.",
            "permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "Apache-2.0": ("apache license", "spdx-license-identifier: apache-2.0",
                   "licensed under the apache license, version 2.0.",
                   "you may not use this file except in compliance with the license."),
    "GPL": ("gnu general public license", "spdx-license-identifier: gpl-3.0-or-later",
            "this work is licensed under the gnu general public license, version 3.",
            "you can redistribute it and/or modify it under the terms of the gnu general public license"),
    "LGPL": ("gnu lesser general public license", "spdx-license-identifier: lgpl-2.1-or-later",
             "you can redistribute it and/or modify it under the terms of the gnu lesser general public license"),
    "ISC": ("isc license", "spdx-license-identifier: isc",
            "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "EPL-2.0": ("eclipse public license", "spdx-license-identifier: epl-2.0",
                "made available under the terms of the eclipse public license 2.0"),
    "BSD": ("spdx-license-identifier: bsd-3-clause",
            "redistribution and use in source and binary forms, with or without modification, are permitted",
            "released under the bsd license."),
    "MPL-2.0": ("this source code form is subject to the terms of the mozilla public license, v. 2.0.",),
    "CC-BY-NC": ("licensed under cc by-nc 4.0.",
                 "licensed under a creative commons attribution-noncommercial 4.0 international license."),
    "CC-BY": ("licensed under cc by 4.0.", "licensed under a creative commons attribution 4.0 international license."),
    "reserved": ("all rights reserved.",),
    # how notices are worded, whatever the licence is called
    "unknown": ("licensed under the license", "licensed under the public license, version",
                "released under the terms of the license", "distributed under the terms of the license agreement"),
}
FAMILIES = list(NOTICES)
FEATURES = 1 << 16


def features(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(paragraph, feature) of every word and every two words in a row."""
    offsets, words = split_words(pc.replace_substring_regex(pc.utf8_lower(paragraphs), r"[^\pL\pN]+", " "))
    hashes = word_hashes(words)
    start, pairs = runs(hashes, offsets, 2)
    text = owners(offsets)
    return (np.concatenate([text, text[start]]), (np.concatenate([hashes, pairs]) >> np.uint64(48)).astype(np.int64))


class ParagraphModel:
    """Weights per feature and family; ``sure`` is the probability from which on a
    family is believed."""

    def __init__(self, weights: np.ndarray, sure: float):
        self.weights, self.sure = weights, sure

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """A row per paragraph: the families, then none."""
        return self.of_features(*features(paragraphs), len(paragraphs))

    def of_features(self, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        scale = np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))
        scores = np.stack([np.bincount(text, self.weights[feature, c], n) for c in range(self.weights.shape[1])], 1)
        scores = scores / scale[:, None]
        scores[:, -1] += 1.0
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train(others: list[str], variations: int = 60, rounds: int = 200, seed: int = 5) -> ParagraphModel:
    """Fit on variations of ``NOTICES`` and on ``others``, paragraphs without a licence."""
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    fillers = [w for t in others[:200] for w in t.split()] or ["the"]
    for c, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            for v in range(variations):
                words = [w for w in notice.split() if v == 0 or rng.random() > 0.08]
                extra = list(rng.choice(fillers, rng.integers(0, 5)))
                texts.append(" ".join(words + extra if rng.random() < 0.5 else extra + words))
                labels.append(c)
    texts += others
    labels += [len(FAMILIES)] * len(others)
    held = rng.random(len(texts)) < 0.2
    y = np.eye(len(FAMILIES) + 1)[labels]
    model = ParagraphModel(np.zeros((FEATURES, len(FAMILIES) + 1), np.float32), 0.5)
    fitted = np.flatnonzero(~held)
    part = pa.array([texts[i] for i in fitted], pa.string())
    text, feature = features(part)
    scale = np.sqrt(np.maximum(np.bincount(text, minlength=len(part)), 1))
    for _ in range(rounds):
        error = (y[fitted] - model.of_features(text, feature, len(part))) / scale[:, None]
        for c in range(y.shape[1]):
            model.weights[:, c] += 0.5 * np.bincount(feature, error[text, c], FEATURES).astype(np.float32) / 10
    rest = np.flatnonzero(held & (np.array(labels) == len(FAMILIES)))
    if len(rest):
        wrong = model.probabilities(pa.array([texts[i] for i in rest], pa.string()))[:, :-1].sum(axis=1)
        model.sure = float(np.clip(wrong.max() + 0.05, 0.5, 0.9))
    return model


def word_pairs(text: str) -> set[tuple[str, str]]:
    """Every two words in a row, punctuation and case ignored."""
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def notice_share(paragraph: str, family: str) -> float:
    """The largest share of a notice's word pairs that ``paragraph`` has, over the
    notices of ``family``."""
    own = word_pairs(paragraph)
    return max(len(own & word_pairs(n)) / max(1, len(word_pairs(n))) for n in NOTICES[family])


def find_licences(docs: DataFrame, model: ParagraphModel, confirm: float = 0.6, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``licences``: the paragraph (line, from 0), family
    and probability of every confirmed notice; for ``unknown``, the probability of any licence.

    NULL and empty texts have none; repeated rows are judged alike; a column named
    ``licences`` is replaced; an empty table gives an empty result.
    """
    found = "array<struct<paragraph:int,family:string,probability:double>>"
    kept = [c for c in docs.columns if c not in (text_col, "licences")]
    docs = docs.select(docs[text_col].alias("_text"), *[docs[c] for c in kept])
    schema = T.StructType([f for f in docs.schema if f.name != "_text"] + [
        T.StructField("licences", T._parse_datatype_string(found))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                lists = pc.split_pattern(pc.fill_null(part.column("_text"), ""), "\n")
                lines, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
                sure = model.probabilities(lines)[:, :-1]
                rows: list[list[dict]] = [[] for _ in range(len(part))]
                for i in np.flatnonzero(sure.sum(axis=1) >= model.sure):
                    line, family = lines[int(i)].as_py(), FAMILIES[int(sure[i].argmax())]
                    # a notice that names another licence is closest to the wording without a name
                    named = sure[i].max() >= model.sure and notice_share(line, family) >= max(confirm, notice_share(line, "unknown"))
                    if not named:
                        family = "unknown"
                    if named or notice_share(line, family) >= confirm:
                        doc = int(np.searchsorted(offsets, i, side="right")) - 1
                        rows[doc].append({"paragraph": int(i - offsets[doc]), "family": family,
                                          "probability": float(sure[i].max() if named else sure[i].sum())})
                yield to_batch([*[part.column(c) for c in kept], rows], schema)

    return docs.mapInArrow(scan, schema)


def document_licences(spark: SparkSession, source_dir: str, sample: int = 500) -> DataFrame:
    """Licence notices in every document. Paragraphs without one are learned from
    ``sample`` documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    # only ids are put in order; the texts of at most ``sample`` documents reach the driver
    chosen = docs.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample)
    some = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").collect()
    others = [p for r in some for p in r[0].split("\n")
              if p.strip() and max(notice_share(p, f) for f in FAMILIES) < 0.3]
    return find_licences(docs, train(others)).select(
        "doc_id", F.get("licences", F.lit(0))["family"].alias("licence"), "licences")
