"""Find license notices in documents, by MinHash bands over windows and exact containment.

Notices are grouped by length. For each length, windows of twice as many words
start at every half window, so that every notice lies whole in some window. A
window with a band equal to one of a notice is a candidate; what counts is the
share of the notice's shingles that stand there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodline.llm.words import hash_shingles, hash_words, slices, split_words

SHINGLE_WORDS = 3
# One row a band: a notice that fills half its window collides in at least one of 24 with a chance of 1 - 0.5 ** 24.
BANDS = 24
CONTAINMENT = 0.75
_FACTORS = np.random.default_rng(5).integers(1, 2**63, BANDS, dtype=np.uint64) | np.uint64(1)

# Notices as their licenses ask authors to put them into files, and short statements in common use.
NOTICES = {
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3"],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "All rights reserved": ["All rights reserved"],
}


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of words of letters and digits, and the first of each text."""
    words = split_words(pc.ascii_lower(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[!-/:-@\[-`{-~]+", " ")))
    hashes, at = hash_shingles(hash_words(words), words.first, SHINGLE_WORDS)
    return hashes, np.searchsorted(at, words.first)


def scan_licenses(documents: DataFrame, notices: dict[str, list[str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each document and license found in it: ``doc_id, license, containment, n_places``.

    ``containment`` is that of the best place, ``n_places`` counts windows that do
    not overlap. Null and empty texts and texts without notices give no row.
    ``notices`` is reference data that travels with the code; it has to have at
    least three words in each notice.
    """
    names = [name for name, texts in notices.items() for _ in texts]
    hashes, first = _shingles(pa.array([t for texts in notices.values() for t in texts], pa.string()))
    own = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
    if not all(map(len, own)):
        raise ValueError("a notice has fewer words than a shingle")
    # Notices whose lengths round up to the same power of two are looked for together.
    by_step: dict[int, list[int]] = {}
    for k, shingles in enumerate(own):
        by_step.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(k)
    bands = {step: [{int((own[k] * f).min()): 0 for k in ks} for f in _FACTORS] for step, ks in by_step.items()}
    keys = {step: [np.array(sorted(b), np.uint64) for b in rows] for step, rows in bands.items()}

    def matches(found: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """``text, notice, containment, first shingle`` of every window that holds a notice."""
        for step, ks in by_step.items():
            # Two blocks of ``step`` shingles make a window; blocks never cross texts.
            counts = -(-np.diff(first) // step)
            text = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = first[text] + place * step
            if not len(starts):
                continue
            joined = np.concatenate([text[1:] == text[:-1], [False]])
            hit = np.zeros(len(starts), bool)
            for f, wanted in zip(_FACTORS, keys[step]):
                low = np.minimum.reduceat(found * f, starts)
                low = np.where(joined, np.minimum(low, np.roll(low, -1)), low)
                hit |= wanted[np.minimum(np.searchsorted(wanted, low), len(wanted) - 1)] == low
            for w in np.flatnonzero(hit):
                window = found[starts[w] : min(starts[w] + 2 * step, first[text[w] + 1])]
                shares = [(float(np.isin(own[k], window).mean()), k) for k in ks]
                best = max(shares)[0]  # versions of a license differ in one word: the closest one counts
                if best >= containment:
                    yield from ((int(text[w]), k, share, int(starts[w])) for share, k in shares if share == best)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, first = _shingles(batch["text"])
            best: dict[tuple[int, str], list] = {}
            for text, k, share, start in matches(found, first):
                row = best.setdefault((text, names[k]), [0.0, 0, -1])
                row[0] = max(row[0], share)
                if start >= row[2]:
                    row[1], row[2] = row[1] + 1, start + 2 * len(own[k])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array([t for t, _ in best], pa.int64())),
                    "license": pa.array([name for _, name in best], pa.string()),
                    "containment": pa.array([r[0] for r in best.values()], pa.float64()),
                    "n_places": pa.array([r[1] for r in best.values()], pa.int64()),
                }
            )

    schema = "doc_id long, license string, containment double, n_places long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
