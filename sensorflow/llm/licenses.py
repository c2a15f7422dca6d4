"""Find license notices in texts by diagonal voting.

Every run of three words that a template also has is a vote for the template
at the diagonal *text position minus template position*.  Votes of an intact
copy share one diagonal; a few added or missing words move it a little, so
neighbouring diagonals are merged.

Licenses of one family differ in a word or two.  So a notice must also agree
with its template in the words that tell licenses apart (``telling_words``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.text_arrays import (
    ALPHANUMERIC,
    ASCII_LOWER,
    span_hashes,
    text_chunks,
    text_of,
    window_hashes,
    word_spans,
)
from sensorflow.session import prepare

RUN = 3  # words per vote


class Template(NamedTuple):
    label: str
    text: str
    exact: bool = False  # a phrase that must stand word for word


PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

# Opening sentences of common notices, as they stand in license headers.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files, to deal in the Software without restriction"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
             "with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("epl-2", "made available under the terms of the Eclipse Public License v2.0"),
    Template("epl-2", "made available under the terms of the Eclipse Public License 2.0"),
    Template("epl-1", "made available under the terms of the Eclipse Public License v1.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("public-domain", "dedicated to the public domain"),
    Template("public-domain", "released into the public domain"),
    Template("cc0", "Creative Commons CC0 1.0 Universal"),
    # Opening lines of the licenses themselves.
    Template("apache-2", "Apache License Version 2.0, January 2004"),
    Template("gpl-2", "GNU General Public License Version 2, June 1991"),
    Template("gpl-3", "GNU General Public License Version 3, 29 June 2007"),
    Template("lgpl-3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    Template("agpl-3", "GNU Affero General Public License Version 3, 19 November 2007"),
)

# Licenses that come in kinds: label and full name.
GNU = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License", "agpl": "GNU Affero General Public License"}
CREATIVE_COMMONS = {
    "cc-by": "Attribution", "cc-by-sa": "Attribution-ShareAlike", "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial", "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Identifiers of the SPDX list, as source files name them.
SPDX = {
    "MIT": "mit", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "ISC": "isc", "MPL-2.0": "mpl-2",
    "EPL-1.0": "epl-1", "EPL-2.0": "epl-2", "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "LGPL-2.1": "lgpl-2", "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3", "CC0-1.0": "cc0", "Unlicense": "unlicense",
    **{f"{label.upper()}-4.0": label for label in CREATIVE_COMMONS},
}
NOTICES += tuple(
    Template(label, f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation")
    for label, name in GNU.items()
)
NOTICES += tuple(
    Template(f"{label}-{version}", text)
    for label, name in GNU.items() for version in (2, 3)
    for text in (f"licensed under the {name}, version {version}", f"under the {label}v{version}", f"under the {label} v{version}")
)
NOTICES += tuple(
    Template(label, f"licensed under a Creative Commons {name} 4.0 International License") for label, name in CREATIVE_COMMONS.items()
)
NOTICES += tuple(Template(label, f"SPDX-License-Identifier: {name}") for name, label in SPDX.items())


# Words that change which license a notice names; some are written as two.
_TELLING = {
    "affero": "affero", "agpl": "affero", "lesser": "lesser", "lgpl": "lesser", "gnu library": "lesser",
    "noncommercial": "noncommercial", "non commercial": "noncommercial",
    "sharealike": "sharealike", "share alike": "sharealike",
    "noderivatives": "noderivatives", "no derivatives": "noderivatives",
    "noderivs": "noderivatives", "no derivs": "noderivatives",
    "attribution nc": "noncommercial", "attribution sa": "sharealike", "attribution nd": "noderivatives",
    "nc sa": "sharealike", "nc nd": "noderivatives",
}
_NUMBER = re.compile(r"v?(\d{1,2})")
_BEFORE_NUMBER = frozenset("license v version".split())


def telling_words(words: Sequence[str]) -> list[tuple[int, str | None, int | None]]:
    """``(place, word, version)`` of the words that tell licenses apart; either word or version is null.

    Only the first number of a version counts: 2 and 2.0 are the same.
    """
    found = []
    for i, word in enumerate(words):
        before = words[i - 1] if i else ""
        told = _TELLING.get(word) or _TELLING.get(f"{before} {word}")
        number = _NUMBER.fullmatch(word)
        if told:
            found.append((i, told, None))
        elif number and (word[0] == "v" or before in _BEFORE_NUMBER):
            found.append((i, None, int(number[1])))
    return found


def _scan(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word bounds and the hashes and first words of all runs of three inside one text."""
    starts, ends, begins = word_spans(data, offsets, ALPHANUMERIC)
    runs = window_hashes(span_hashes(data, starts, ends), RUN)
    owner = text_of(begins)
    if len(starts) < RUN:
        return starts, ends, begins, runs[:0], np.zeros(0, np.int64)
    first = np.flatnonzero(owner[: len(runs)] == owner[RUN - 1 :])
    return starts, ends, begins, runs[first], first


def _runs_of(text: str) -> tuple[np.ndarray, list[str], list[str]]:
    """Hashes and words of a template's runs, and all its words."""
    raw = text.encode().lower()
    data = np.frombuffer(raw, np.uint8)
    starts, ends, _, runs, first = _scan(data, np.array([0, len(data)]))
    words = [raw[a:b].decode() for a, b in zip(starts, ends, strict=True)]
    return runs, [" ".join(words[i : i + RUN]) for i in first], words


def _template_table(spark: SparkSession, templates: tuple[Template, ...]) -> tuple[np.ndarray, int, DataFrame]:
    """Hashes of all runs, the words of the longest template, and a row per run."""
    rows, hashes, longest = [], [], 0
    for number, template in enumerate(templates):
        runs, texts, words = _runs_of(template.text)
        hashes.append(runs)
        longest = max(longest, len(words))
        telling = telling_words(words)
        told = sorted({word for _, word, _ in telling if word})
        version = next((version for _, _, version in telling if version is not None), None)
        rows += [
            (number, template.label, template.exact, len(runs), len(words), told, version, at, int(run), text)
            for at, (run, text) in enumerate(zip(runs.view(np.int64), texts, strict=True))
        ]
    schema = "template int, label string, exact boolean, runs int, size int, told array<string>, version int, at int, run long, words string"
    return np.unique(np.concatenate(hashes)), longest, spark.createDataFrame(rows, schema)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
    least_share: float = 0.7,
    slack: int = 4,
) -> DataFrame:
    """License phrases and notices of every text, one row per id.

    Texts are lower-cased (A to Z) and cut into words of digits, letters and
    non-ASCII characters.  A phrase counts at each place where its words stand
    in a row.  A notice is found where at least ``least_share`` of its runs vote
    for diagonals no more than ``slack`` words apart, and where the words that
    tell licenses apart are the template's: "lesser", "noncommercial" and the
    like, and the version if the template has one.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, or
    null), ``base_labels``, ``labels`` (with the notices'; both sorted and
    joined by commas) and ``score`` (the largest share of runs found of any
    template).

    A null or empty text has no words.  Rows that repeat an id are taken as
    copies of one text.  Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    wanted, longest, templates = _template_table(spark, phrases + notices)
    reach = longest + slack + 1
    low = np.zeros(1 << 16, dtype=bool)
    low[(wanted & np.uint64(0xFFFF)).astype(np.int64)] = True
    key = docs.schema[id_col].dataType.simpleString()

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_text, last_text, data, offsets in text_chunks(batch.column(1)):
                data = ASCII_LOWER[data]
                starts, ends, begins, runs, first = _scan(data, offsets)
                near = np.flatnonzero(low[(runs & np.uint64(0xFFFF)).astype(np.int64)])
                hit = near[np.isin(runs[near], wanted)]
                at = first[hit]
                owner = np.searchsorted(begins, at, side="right") - 1
                words = [
                    " ".join(data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in range(a, a + RUN))
                    for a in at.tolist()
                ]
                # Telling words near the hits; a gap between two stretches of text parts their words.
                telling = []
                stretch = np.flatnonzero(np.r_[True, (np.diff(at) > 2 * reach) | (np.diff(owner) > 0)]) if len(at) else at
                for a, b in zip(stretch.tolist(), [*stretch[1:].tolist(), len(at)], strict=False):
                    begin, end = int(begins[owner[a]]), int(begins[owner[a] + 1])
                    low_at, high_at = max(begin, int(at[a]) - reach), min(end, int(at[b - 1]) + reach)
                    near_words = [
                        data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in range(low_at, high_at)
                    ]
                    told = [(low_at - begin + i, word, version) for i, word, version in telling_words(near_words)]
                    places = np.array([place for place, _, _ in told], np.int64)
                    for here in (at[a:b] - begin).tolist():
                        telling.append(told[np.searchsorted(places, here - reach) : np.searchsorted(places, here + reach)])
                texts = np.arange(last_text - first_text)
                rows = pa.array(np.r_[texts, owner] + first_text)
                none = [None] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        pa.array(np.diff(begins)[np.r_[texts, owner]]),
                        pa.array(none + (at - begins[owner]).tolist(), pa.int64()),
                        pa.array(none + runs[hit].view(np.int64).tolist(), pa.int64()),
                        pa.array(none + words, pa.string()),
                        pa.array(
                            none + [[dict(zip(("place", "word", "version"), t, strict=True)) for t in some] for some in telling],
                            pa.list_(pa.struct({"place": pa.int64(), "word": pa.string(), "version": pa.int32()})),
                        ),
                    ],
                    ["id", "n_words", "position", "run", "words", "telling"],
                )

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        votes,
        f"id {key}, n_words long, position long, run long, words string, "
        "telling array<struct<place:long,word:string,version:int>>",
    )
    cast = found.join(F.broadcast(templates), ["run", "words"], "left")  # a few hundred rows
    diagonals = (
        cast.groupBy("id", "template", (F.col("position") - F.col("at")).alias("diagonal"))
        .agg(
            F.max("n_words").alias("n_words"),
            F.first("label").alias("label"),
            F.first("exact").alias("exact"),
            F.first("runs").alias("runs"),
            F.first("size").alias("size"),
            F.first("told").alias("told"),
            F.first("version").alias("version"),
            F.collect_set("at").alias("votes"),
            F.array_distinct(F.flatten(F.collect_set("telling"))).alias("telling"),
        )
    )
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("id", "template", "span")
        .agg(
            F.max("n_words").alias("n_words"),
            F.first("label").alias("label"),
            F.first("exact").alias("exact"),
            F.min("diagonal").alias("start"),
            (F.max("diagonal") + F.first("size")).alias("stop"),
            F.first("told").alias("told"),
            F.first("version").alias("version"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("telling")))).alias("telling"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("votes")))) / F.first("runs")).alias("share"),
        )
    )
    place = F.col("exact") & (F.col("share") == 1)
    inside = F.filter("telling", lambda t: t.word.isNotNull() & (t.place >= F.col("start")) & (t.place < F.col("stop")))
    versions = F.filter(  # a few words may stand before the version
        "telling", lambda t: t.version.isNotNull() & (t.place >= F.col("start")) & (t.place < F.col("stop") + slack)
    )
    same_words = F.array_sort(F.array_distinct(F.transform(inside, lambda t: t.word))) == F.col("told")
    same_version = F.col("version").isNull() | F.coalesce(F.get(versions, F.lit(0)).version == F.col("version"), F.lit(False))
    notice = ~F.col("exact") & (F.col("share") >= least_share) & same_words & same_version
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return spans.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(place).alias("n_base"),
        F.min(F.when(place, F.col("start"))).alias("first_word"),
        F.max(F.when(place, F.col("start"))).alias("last_word"),
        joined(place).alias("base_labels"),
        joined(place | notice).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("id", id_col)
