"""Licence notices in texts: a paragraph classifier, confirmed by templates.

A logistic regression over hashed runs of one to three words names the licence
family of every paragraph (line), or ``none``. It is trained on the templates below,
with words left out and with other text around them, against paragraphs of the
corpus. Half of the examples only set the temperature that turns scores into
probabilities; a paragraph whose best family stays under ``least`` is
``unknown``. A prediction is confirmed when the paragraph also holds most word pairs
of one of the family's templates. Notices that are broken over neighbouring lines,
also behind comment marks, are found by these pairs and then judged as one line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordguard.llm.tables import hash_share
from recordguard.llm.words import Words, in_pieces, mix, split_words

NONE = "none"
UNKNOWN = "unknown"
BUCKETS = 1 << 13
OVERLAP = 0.6

# Usual short notices of each licence family.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", "SPDX-License-Identifier: Apache-2.0"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."),
    "cc-by-nc": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."),
    "cc-by-sa": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "Released into the public domain under CC0 1.0."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "SPDX-License-Identifier: GPL-3.0-or-later"),
    "lgpl": ("This library is licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    "mit": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "SPDX-License-Identifier: MIT"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"),
    "proprietary": ("All rights reserved. No part of this publication may be reproduced without prior written permission.", "Confidential and proprietary. All rights reserved.", "All rights reserved."),
}
FAMILIES = [*sorted(TEMPLATES), NONE]
_COMMENT = np.zeros(256, bool)
_COMMENT[list(b"#*/;%!<>-|")] = True


def _paragraphs(texts: pa.Array):
    """Word runs of every line that has words: bucket and word pair of each run, first run and text span of each line, and its row."""
    words = split_words(texts, marks_apart=True)
    breaks = np.flatnonzero(words.data == ord("\n"))
    line = np.searchsorted(breaks, words.start)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    number = np.cumsum(new) - 1
    h = words.hash
    two, three = np.zeros_like(h), np.zeros_like(h)
    two[:-1] = np.where(number[1:] == number[:-1], mix(h[:-1] * np.uint64(3) + h[1:]), 0)
    three[:-2] = np.where(number[2:] == number[:-2], mix(two[:-2] * np.uint64(5) + h[2:]), 0)
    buckets = np.stack([np.where(x == 0, BUCKETS, x >> np.uint64(51)).astype(np.int64) for x in (h, two, three)], 1)
    return words, buckets, two, first, row[first]


def _features(texts: list[str]) -> np.ndarray:
    """Share of each bucket among the word runs of one-line texts."""
    out = np.zeros((len(texts), BUCKETS + 1), np.float32)
    words, buckets, _, first, row = _paragraphs(pa.array([t.replace("\n", " ") for t in texts]))
    np.add.at(out, (np.repeat(row, np.diff([*first, len(words.hash)]))[:, None], buckets), 1)
    out[:, BUCKETS] = 0
    return out / np.maximum(np.sqrt(out.sum(1, keepdims=True)), 1)


def learn_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 1000, seed: int = 13) -> tuple[np.ndarray, float]:
    """Weights and temperature, with the paragraphs of about ``sample`` texts, chosen by a hash of ``key``, as examples of no licence."""
    rng = np.random.default_rng(seed)
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    share = sample / max(1, rows.count())
    lines = rows.where(hash_share(F.col("id"), seed) < share).select(F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(~F.lower("line").rlike("licen[sc]e|copyright|rights reserved|spdx|cc by|public domain"))
    other = [r.line[:2000] for r in lines.orderBy(F.xxhash64("line")).limit(sample).collect()] or ["nothing"]
    texts, labels = list(other), [len(FAMILIES) - 1] * len(other)
    for number, family in enumerate(FAMILIES[:-1]):
        for _ in range(60):
            words = str(rng.choice(TEMPLATES[family])).split()
            words = [w for w in words if rng.random() > 0.08 * rng.integers(0, 2)]
            around = str(rng.choice(other)).split()[: int(rng.integers(0, 12))]
            texts.append(" ".join([*around, *words] if rng.random() < 0.5 else [*words, *around]))
            labels.append(number)
    x, y = _features(texts), np.array(labels)
    used = np.flatnonzero(x.any(0))
    train = rng.random(len(y)) < 0.5
    a, wanted = x[:, used], np.eye(len(FAMILIES), dtype=np.float32)[y]
    weight = (1 / np.maximum(wanted[train].sum(0), 1)).astype(np.float32)[y[train]]
    own = a[train]
    w = speed = np.zeros((len(used), len(FAMILIES)), np.float32)
    for _ in range(150):
        speed = 0.9 * speed - own.T @ ((_softmax(own @ w) - wanted[train]) * weight[:, None])
        w = w + speed
    held = a[~train] @ w
    loss = {t: -np.log(_softmax(held / t)[np.arange(len(held)), y[~train]] + 1e-12).mean() for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
    weights = np.zeros((BUCKETS + 1, len(FAMILIES)), np.float32)
    weights[used] = w
    return weights, min(loss, key=loss.get)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _pairs(text: str) -> np.ndarray:
    two = _paragraphs(pa.array([text]))[2]
    return np.unique(two[two != 0])


_FOUND = "array<struct<family: string, probability: double, confirmed: boolean, start: long, end: long>>"


def _broken(words: Words, templates: list[np.ndarray]) -> list[tuple[int, int, int, bytes]]:
    """``(row, first word, last word, text)`` where neighbouring lines together hold most word pairs of a template.

    Words of comment marks alone are left out. A blank line ends a paragraph.
    """
    marks = np.concatenate([[0], np.cumsum(_COMMENT[words.data])])
    plain = np.flatnonzero(marks[words.end] - marks[words.start] < words.end - words.start)
    if len(plain) < 2:
        return []
    line = np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.start[plain])
    row = np.searchsorted(words.first, plain, "right") - 1
    h = words.hash[plain]
    two = mix(h[:-1] * np.uint64(3) + h[1:])
    apart = (row[1:] != row[:-1]) | (np.diff(line) > 1)
    known = np.unique(np.concatenate(templates))
    at = np.minimum(np.searchsorted(known, two), len(known) - 1)
    hits = np.flatnonzero((known[at] == two) & ~apart)
    paragraph = np.cumsum(apart)[hits]
    out = []
    for pairs in templates:
        chosen = np.isin(two[hits], pairs)
        own, block = hits[chosen], paragraph[chosen]
        need, room = int(np.ceil(OVERLAP * len(pairs))), 2 * len(pairs)
        ahead = np.arange(len(own) - need + 1)
        close = ahead[(own[ahead + need - 1] - own[ahead] <= room) & (block[ahead + need - 1] == block[ahead])]
        done = -1
        for i in close.tolist():
            if own[i] <= done:
                continue
            last = int(np.searchsorted(own, own[i] + room, "right")) - 1
            while block[last] != block[i]:
                last -= 1
            a, b = own[i], own[last] + 1
            if line[a] == line[b] or np.isin(pairs, two[a:b]).mean() < OVERLAP:
                continue
            done = b
            text = b" ".join(words.data[words.start[k] : words.end[k]].tobytes() for k in plain[a : b + 1])
            out.append((int(row[a]), int(plain[a]), int(plain[b]), text))
    return out


def _scan(weights: np.ndarray, temperature: float, least: float):
    def judged(words, buckets, two, first, row, templates):
        """Row, first and last word, family, probability and confirmation of each line that looks like a notice."""
        if not len(first):
            return
        runs = np.add.reduceat((buckets < BUCKETS).sum(1), first)
        score = np.add.reduceat(weights[buckets].sum(1), first) / np.sqrt(runs)[:, None]
        chance = _softmax(score / temperature)
        ends = [*first[1:], len(two)]
        for i in np.flatnonzero(chance.argmax(1) < len(FAMILIES) - 1):
            best = int(chance[i].argmax())
            own = two[first[i] : ends[i]]
            overlap = max(np.isin(t, own).mean() for t in templates[FAMILIES[best]])
            sure = chance[i, best] >= least
            yield int(row[i]), int(first[i]), int(ends[i] - 1), FAMILIES[best] if sure else UNKNOWN, float(chance[i, best]), bool(sure and overlap >= OVERLAP)

    def run(batches):
        templates = {f: [_pairs(t) for t in own] for f, own in TEMPLATES.items()}
        every = [t for own in templates.values() for t in own]
        kind = pa.list_(pa.struct([("family", pa.string()), ("probability", pa.float64()), ("confirmed", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in in_pieces(batches, "text", 1 << 20):
            parts = _paragraphs(batch.column("text"))
            words = parts[0]
            notices: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            for r, *notice in judged(*parts, templates):
                notices[r].append(tuple(notice))
            broken = _broken(words, every)
            joined = judged(*_paragraphs(pa.array([b[3].decode("utf-8", "replace") for b in broken], pa.string())), templates)
            for k, _, _, family, chance, confirmed in sorted(joined, key=lambda n: -n[4]):
                r, a, b, _ = broken[k]
                beside = [n for n in notices[r] if n[1] < a or n[0] > b]
                if confirmed and not any(n[4] for n in notices[r] if n not in beside):
                    notices[r] = sorted([*beside, (a, b, family, chance, confirmed)])
            found = []
            for r, own in enumerate(notices):
                begin = words.start[words.first[r]] if own else 0
                found.append(
                    [{"family": f, "probability": p, "confirmed": c, "start": int(words.start[a] - begin), "end": int(words.end[b] - begin)} for a, b, f, p, c in own]
                )
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], names=["id", "notices"])

    return run


def find_licences(docs: DataFrame, model: tuple[np.ndarray, float], key: str = "doc_id", text: str = "text", least: float = 0.6) -> DataFrame:
    """One row per document: key and ``notices``, the lines or runs of lines that look like a licence notice.

    A notice has ``family``, ``probability``, ``confirmed`` and the bytes it spans,
    counted from the text's first word. A null or empty text has none. ``key`` must
    be an integer. Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(_scan(*model, least), f"id long, notices {_FOUND}").withColumnRenamed("id", key)
