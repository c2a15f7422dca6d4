import collections
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.llm.contamination import contaminated_documents
from sensorflow.llm.languages import identify_languages, train_languages
from sensorflow.llm.licenses import scan_licenses
from sensorflow.llm.packing import pack_documents, pack_windows
from sensorflow.llm.quality import quality_scores, vote_model
from sensorflow.llm.tokens import BatchTokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_statistics_match_plain_counts(odd_docs):
    rows = {r.doc_id: r for r in quality_scores(odd_docs).collect()}
    for doc in odd_docs.collect():
        text, row = doc.text or "", rows[doc.doc_id]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        at = collections.defaultdict(list)
        for i in range(len(words) - 7):
            at[tuple(words[i : i + 8])].append(i)
        repeated = {j for starts in at.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert (row.n_symbols, row.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_votes_find_the_rule_that_errs():
    """Made-up votes: three rules are mostly right, the last is a coin."""
    dice = np.random.default_rng(1)
    good = dice.random(20_000) < 0.8
    votes = np.stack([np.where(dice.random(len(good)) < p, good, ~good) for p in (0.95, 0.9, 0.9, 0.5)], axis=1) * 2 - 1
    patterns, index, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = vote_model(patterns, counts.astype(float))[index.ravel()] >= 0.5
    assert (found == good).mean() > 0.94


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert quality_scores(no_docs).count() == 0
    assert scan_licenses(no_docs).count() == 0
    assert pack_documents(no_docs).count() == 0
    assert contaminated_documents(no_docs, items).count() == 0
    assert contaminated_documents(items.toDF("doc_id", "text"), items.limit(0)).count() == 0


def test_license_phrases_and_notices(spark):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    texts = [
        None, "", "under the MIT-License, under the mit license", "cc by nc by nc cc by nc", "Apache License, Version 2.0",
        "Redistribution, use in source and binary forms, with or without modification, are permitted provided that the "
        "following few conditions are met", "under the mit licenses", "mit license under the", "x " * 5000 + "CC BY-NC 4.0",
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words long")
    rows = {r.doc_id: r for r in scan_licenses(docs.union(docs)).collect()}  # repeated rows are one text
    for key, text in enumerate(texts):
        words, places, labels = LICENSE_WORD.findall(ascii_lower(text)), [], set()
        for label, phrase in phrases.items():
            wanted = phrase.split()
            found = [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
            places += found
            labels |= {label} if found else set()
        row = rows[key]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
    assert rows[5].labels == "bsd" and 0.5 < rows[5].score < 1


def test_notices_of_one_license_family_are_told_apart(spark):
    gnu, cc = "licensed under the GNU {}General Public License{}", "licensed under a Creative Commons Attribution{} International License"
    texts = {
        gnu.format("", ", version 3"): "gpl-3",
        gnu.format("", " v3"): "gpl-3",
        gnu.format("", " (GPL), version 3.0"): "gpl-3",
        gnu.format("", ", version 2"): "gpl-2",
        gnu.format("", ""): "",
        gnu.format("Lesser ", ", version 3"): "lgpl-3",
        gnu.format("", ", version 1"): "",
        cc.format(" 4.0"): "cc-by",
        cc.format("-NonCommercial 4.0"): "cc-by-nc",
        cc.format("-ShareAlike 4.0"): "cc-by-sa",
        cc.format("-NonCommercial-NoDerivatives 4.0"): "cc-by-nc-nd",
        cc.format("-Non-Commercial 4.0"): "",
        f"{cc.format(' 4.0')}. The data is {cc.format('-NonCommercial 4.0')}": "cc-by,cc-by-nc",
    }
    docs = [(i, f"This work is {text}. Other words follow here, and more of them.") for i, text in enumerate(texts)]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_common_notices_and_near_misses(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    texts = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by-nc,cc-by-nc-sa",  # the phrase cc by nc stands in it
        "SPDX-License-Identifier: Proprietary": "",
        "Released under the GPLv3.": "gpl-3",
        "Released under the LGPL v3.": "lgpl-3",
        free.format("General Public License"): "gpl",
        free.format("Lesser General Public License"): "lgpl",
        free.format("Affero General Public License"): "agpl",
        "To the extent possible, all rights are waived under Creative Commons CC0 1.0 Universal": "cc0",
        "are made available under the terms of the Eclipse Public License v2.0": "epl-2",
        "The author released this work into the public domain": "",
        "This file has been released into the public domain": "public-domain",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "gpl-3",
        "The library is open to the public, and the license of its bar is new": "",
    }
    docs = [(i, f"Some words first. {text}. Other words follow here.") for i, text in enumerate(texts)]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_benchmark_items_are_found_in_any_case_and_place(spark):
    item = "Which river flows through the old town of Éxampleñon and où does it reach the émeraude sea"
    filler = "some other words that say nothing of interest at all " * 30
    docs = [
        (1, filler + item.upper() + "! " + filler), (2, filler), (3, None), (4, ""), (5, item), (5, item),
        (6, " ".join(reversed(item.split()))), (7, item[: len(item) // 2]),
    ]
    items = spark.createDataFrame([(1, item, "east"), (2, None, ""), (3, "", None), (4, "unrelated entry of words", None)], "item_id long, text string, score string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()} == {(1, 1), (5, 1)}
    several = contaminated_documents(docs, items, index_bytes=40)  # an index per slice of the items
    assert {(r.doc_id, r.item_id) for r in several.collect()} == {(1, 1), (5, 1)}
    answered = contaminated_documents(docs, items, answer_col="score")  # the answer does not stand in any text
    assert answered.count() == 0


def test_packing_covers_every_token_once(odd_docs):
    plain = BatchTokenizer(TOKENIZER)
    rows = pack_documents(odd_docs, capacity=64, group=8).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc in odd_docs.collect():
        ids, at = np.append(plain.whole(doc.text or ""), np.uint32(0)), 0
        for piece in sorted(pieces[doc.doc_id], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].astype("<u4").tobytes())
            at += piece.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for piece in sorted(held, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 64


def test_windows_hold_their_capacity():
    dice = np.random.default_rng(2)
    sizes = dice.integers(1, 257, 500).tolist()
    windows = pack_windows(sizes, 1024)
    assert sorted(i for items in windows for i in items) == list(range(500))
    sums = [sum(sizes[i] for i in items) for items in windows]
    assert max(sums) <= 1024 and len(windows) <= -(-sum(sizes) // 1024) + 2


_shared = BatchTokenizer(TOKENIZER)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["'s", "'", "'ll", "'re", "'v", " ", "  ", "\n", "\t", "ab", "é", "1", "!", "_", "d", "×", "中", "\x0b"]), max_size=12))
def test_batch_tokens_equal_the_tokenizers(parts):
    text = "".join(parts)
    assert _shared.encode(pa.array([text, None]))[0].tolist() == _shared.whole(text).tolist()


def test_languages_on_held_out_texts(spark):
    """Made-up sentences from small vocabularies."""
    words = {"en": "the of and house water bread with from".split(), "de": "der und das haus wasser brot mit von".split()}
    dice = np.random.default_rng(4)
    rows = [(i, " ".join(dice.choice(words[lang], 12)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id < 80"))
    held_out = identify_languages(docs.where("doc_id >= 80"), model).join(docs, "doc_id").collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in held_out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? ½ 10² ①"), (4, "中")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    untrained = train_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, untrained).collect()} == {"und"}
