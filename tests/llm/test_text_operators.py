"""Text operators against plain versions of the same rules, on small rows made up for these tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from concordia.llm import byte_pairs, license_scan, quality_trees, shingle_join, suffix_dedup, suffix_scores, token_files

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, score string, n_words string"
BASE = " ".join(f"word{k}" for k in range(60))
PASSAGE = "a passage of more than fifty bytes that several documents have in common, word for word"
TEXTS = [
    BASE, BASE, BASE.replace("word30", "other"), "Mixed CASE " + BASE, PASSAGE, "before " + PASSAGE + " after", PASSAGE[10:] + PASSAGE,
    None, "", " \n\t ", "one", "One", "two words", "é" * 70, "x" + "é" * 70, "a" * 300, "a" * 120, "the cat sat " * 40,
    "same line here\nsame line here\nsame line here\nlast # * line", "<|endoftext|> in a text  with   spaces  and\nlines ",
    "long " + " ".join(f"w{k % 977}x{k % 31}" for k in range(30_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k + 1, text, None if k % 5 == 0 else f"s{k % 3}", "clash", None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, lower=False):
    raw = (text or "").encode()
    return WORD.findall(raw.lower() if lower else raw)


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for k, text in enumerate(TEXTS):
        w = words(text, lower=True)
        sets[k + 1] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}
    assert shingle_join.near_duplicates(empty).count() == 0
    kept = shingle_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d in group if group[d] == d}


def test_near_duplicates_without_ids_and_with_repeated_rows(spark):
    rows = [(None, BASE), (3, BASE), (3, BASE), (2, BASE + " end"), (9, None)]
    found = Counter(tuple(r) for r in shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "component_id").collect())
    assert found == {(None, None): 1, (3, 2): 2, (2, 2): 1, (9, 9): 1}


def test_bitmaps_tell_large_sets_apart(spark):
    found = np.sort(np.random.default_rng(1).integers(0, 2**64, 9000, dtype=np.uint64))
    pairs = {"apart": (found[::2], found[1::2]), "alike": (found[:4000], found[300:4300]), "longer": (found[:4000], found[:4800]), "equal": (found, found)}
    rows = [(k, *((len(x), shingle_join._parity(x).tolist()) for x in pair)) for k, pair in pairs.items()]
    table = spark.createDataFrame(rows, "name string, x struct<n int, parity array<bigint>>, y struct<n int, parity array<bigint>>")
    assert {r.name for r in table.where(shingle_join._may_be_similar(75)).collect()} == {"alike", "longer", "equal"}


def test_repeated_strings_match_a_plain_search(docs, empty):
    seen, expected = {}, {}
    for doc, text in enumerate(TEXTS, 1):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if seen.setdefault(raw[p : p + 50], doc) < doc:
                gone[p : p + 50] = b"\1" * 50
        expected[doc] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    clash = docs.selectExpr("*", "1 as _size", "'x' as _packed")
    assert {bytes(r._kept) for r in suffix_dedup.without_repeats(clash).collect()} == set(expected.values())
    result = suffix_dedup.without_repeats(docs)
    assert result.columns[:-2] == ["doc_id", "source", "score", "n_words", "text"]
    rows = result.collect()
    assert {r.doc_id: bytes(r._kept) for r in rows} == expected
    assert next(r.text for r in rows if r.doc_id == 8) is None
    assert suffix_dedup.without_repeats(empty).count() == 0


def test_a_common_string_in_different_texts_costs_no_comparison(spark):
    rng = np.random.default_rng(5)
    texts = [bytes(rng.integers(97, 123, 240).astype(np.uint8)).decode() for _ in range(6000)]
    rows = spark.createDataFrame([(k, x[:120] + "twenty bytes in all." + x[120:]) for k, x in enumerate(texts)], "doc_id bigint, text string").repartition(4)
    matched = suffix_dedup._exchanged_anchors(rows, 1).groupBy("part").applyInArrow(suffix_dedup._match, suffix_dedup._FOUND)
    assert matched.where("anchor is not null").count() < 50


def test_texts_without_ids_keep_their_bytes(spark):
    rows = spark.createDataFrame([(None, PASSAGE), (5, PASSAGE), (6, PASSAGE), (6, PASSAGE)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.text) for r in suffix_dedup.without_repeats(rows).collect()) == [(0, PASSAGE), (5, PASSAGE), (6, ""), (6, "")]


def test_sorted_strings_agree_with_a_set():
    rng = np.random.default_rng(3)
    raw = rng.integers(97, 99, 4000).astype(np.uint8)
    raw[1000:2000] = raw[:1000]
    starts, doc = np.arange(3900), np.arange(3900) // 500
    least = {}
    for s, d in zip(starts, doc, strict=True):
        least.setdefault(raw[s : s + 50].tobytes(), d)
    expected = [least[raw[s : s + 50].tobytes()] < d for s, d in zip(starts, doc, strict=True)]
    assert suffix_dedup.shared_strings(raw, starts, np.zeros(3900, np.int64), doc).tolist() == expected


def test_byte_pairs_match_the_library_and_decode_again(docs, empty):
    content = byte_pairs.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    encoded = byte_pairs.encode_texts(docs, content)
    rows = byte_pairs.decode_ids(encoded, content).collect()
    assert {r.doc_id: (r.ids, r.text) for r in rows} == {k: (library.encode(t or "", add_special_tokens=False).ids, t or "") for k, t in enumerate(TEXTS, 1)}
    sums = {r.doc_id: r.ids_sha256 for r in byte_pairs.round_trips(docs, content).collect()}
    assert sums[9] == hashlib.sha256(b"").hexdigest()
    assert byte_pairs.encode_texts(empty, content).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, scratch):
    content = byte_pairs.tokenizer_file("word_bpe_49k.json")
    library, path = Tokenizer.from_str(content), os.path.join(scratch, "tokens")
    token_files.write_tokens(docs, path, content, end=2)
    start, expected = 0, {}
    for doc, text in enumerate(TEXTS, 1):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_files.token_index(spark, path).collect()} == expected
    some = token_files.read_tokens(spark, path, ["doc_id", "n_tokens"], first=3, last=4)
    assert {r.doc_id: r.n_tokens for r in some.collect()} == {3: expected[3][1], 4: expected[4][1]}
    assert "tokens:array" not in some._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]


def test_token_files_past_five_digits_keep_their_order(spark, scratch):
    for doc, name in ((1, "part-99999-a-c000"), (2, "part-100000-a-c000"), (3, "part-100001-a-c000")):
        rows = pa.table({"doc_id": pa.array([doc], pa.int64()), "n_tokens": pa.array([doc], pa.int64()), "tokens": pa.array([[7] * doc], pa.list_(pa.int32()))})
        pq.write_table(rows, os.path.join(scratch, f"{name}.parquet"))
    assert {r.doc_id: r.start for r in token_files.token_index(spark, scratch).collect()} == {1: 0, 2: 1, 3: 3}


def test_quality_counts_and_constraint(docs, empty):
    for row in quality_trees.judge_quality(docs, None).collect():
        w = WORD.findall((TEXTS[row.doc_id - 1] or "").encode())
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        inside = {j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(len(x.decode()) for x in w), len(inside))
        assert row.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w)) and row.kept == (not row.base_failed)
    assert quality_trees.judge_quality(empty, None).count() == 0
    assert quality_trees.fit_quality_model(docs, docs.selectExpr("doc_id", "1 as quality")) is None
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    good = ((rows[:, 0] + 0.3 * rng.random(4000) < 0.6) | (rows[:, 1] > 0.8)).astype(float)
    trees = quality_trees.fit_trees(rows[:3000], good[:3000], np.array([-1, 0, 0]))
    assert ((trees.score(rows[3000:]) > 0) == (good[3000:] > 0)).mean() > 0.85
    steps = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5), np.full(200, 0.5)])
    assert (np.diff(trees.score(steps)) <= 1e-9).all()


def test_suffix_scores(spark, empty):
    rng = np.random.default_rng(5)
    parts = ["ba", "ko", "ri", "tem", "lu"]
    texts = [" ".join("".join(rng.choice(parts, 2)) for _ in range(80)) for _ in range(60)] + [None, "zzqx wvvk qqqj xzzq"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in suffix_scores.score_texts(rows, rows["doc_id"] < 40).collect()}
    count = Counter(w for t in texts[:40] for w in [*t.split(), None])
    n, v = sum(count.values()), len(count)
    for k, text in enumerate(texts):
        tokens = [*(text or "").split(), None]
        assert (found[k].held_out, found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (k >= 40, len(tokens), sum(count[w] > 0 for w in tokens), n)
        assert found[k].base_score == pytest.approx(sum(np.log10((count[w] + 1) / (n + v + 1)) for w in tokens))
    assert found[61].score / found[61].n_tokens < min(found[k].score / found[k].n_tokens for k in range(60))
    assert suffix_scores.score_texts(empty, empty["doc_id"] > 0).count() == 0


def test_suffix_scores_learn_rare_contexts(spark):
    rng = np.random.default_rng(6)
    filler = [" ".join(f"word{k}" for k in rng.integers(0, 50, 2000)) for _ in range(30)]
    pairs = ["green apple tree . red stone wall"] * 10
    asked = ["green apple tree", "green stone tree", "tree apple green"]
    rows = spark.createDataFrame(list(enumerate(asked + pairs + filler)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in suffix_scores.score_texts(rows, rows["doc_id"] >= 3).collect()}
    assert found[0].base_score == pytest.approx(found[1].base_score) == pytest.approx(found[2].base_score)
    assert found[0].score > found[1].score + 2 and found[0].score > found[2].score + 2


def plain_suffix_tree(training):
    """Probability of a next word (None: the end) after a history, from nested counts of all contexts."""
    counts = {}
    for text in training:
        symbols = ["<start>", *text.split(), None]
        for at in range(1, len(symbols)):
            for size in range(at + 1):
                counts.setdefault(tuple(symbols[at - size : at]), Counter())[symbols[at]] += 1
    whole = counts[()]
    n, once = sum(whole.values()), sum(c == 1 for c in whole.values())
    kept = {()}
    for context in sorted(counts, key=len)[1:]:
        own, shorter = counts[context], counts[context[1:]]
        total, less = sum(own.values()), sum(shorter.values())
        if total >= suffix_scores.LEAST_COUNT and context[1:] in kept and context[:-1] in kept:
            if sum(c * np.log(c / total * less / shorter[w]) for w, c in own.items()) / total >= suffix_scores.LEAST_DIVERGENCE:
                kept.add(context)

    def chance(history, word):
        unknown = (once + 1) / (n + once + 1)
        p = (1 - unknown) * whole[word] / n if whole[word] else unknown
        for size in range(1, len(history) + 1):
            context = tuple(history[len(history) - size :])
            if context not in kept:
                break
            own = counts[context]
            p = (own[word] + len(own) * p) / (sum(own.values()) + len(own))
        return p

    return chance, [*whole, "never heard"], kept


def test_scores_are_probabilities_of_a_plain_suffix_tree(spark):
    rng = np.random.default_rng(8)
    phrases = ["a b c d e", "x b c a", "c d a b c d x", "b b b", "e a"]
    texts = [" ".join(rng.choice(phrases, rng.integers(0, 12))) for _ in range(150)] + ["a b c new d e", "new", "", "x b c d e a b new new a b c d e"]
    chance, symbols, kept = plain_suffix_tree(texts[:120])
    for history in (["<start>"], ["<start>", "a", "b", "c"], ["<start>", "x", "b", "c"], ["<start>", "new", "b"]):
        assert sum(chance(history, w) for w in symbols) == pytest.approx(1)
    assert max(map(len, kept)) > 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in suffix_scores.score_texts(rows, rows["doc_id"] < 120).collect():
        line = ["<start>", *texts[r.doc_id].split(), None]
        assert r.score == pytest.approx(sum(np.log10(chance(line[:k], line[k])) for k in range(1, len(line))))


def test_scores_do_not_depend_on_how_the_work_is_dealt(spark, monkeypatch):
    rng = np.random.default_rng(9)
    phrases = ["a b c d e", "x b c a", "c d a b c d x", "b b b", "e a"]
    texts = [" ".join(rng.choice(phrases, rng.integers(0, 12))) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for name, value in (("GROUP_BYTES", 500), ("COMMON", 40)):
        monkeypatch.setattr(suffix_scores, name, value)
    chance, _, _ = plain_suffix_tree(texts[:120])
    found = suffix_scores.score_texts(rows, rows["doc_id"] < 120).collect()
    assert len(found) == len(texts)
    for r in found:
        line = ["<start>", *texts[r.doc_id].split(), None]
        assert r.score == pytest.approx(sum(np.log10(chance(line[:k], line[k])) for k in range(1, len(line))))


def test_words_of_letters_are_encoded_without_parting_characters():
    content = byte_pairs.tokenizer_file("word_bpe_49k.json")
    coder, library = token_files.WordTokens(content), Tokenizer.from_str(content)
    text = "plain words, \u0130stanbul \u0130. don't it's . , x. x.. a.b 's \ufb01. \u0149, \u4e2d\u6587. \x01 \x01. end"
    assert coder.encode([text.encode()])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    calls = []

    class Counted:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return library.encode_batch_fast(texts, **options)

    coder.library = Counted()
    coder.encode([b"several unseen words. here, too"])
    assert calls and not any("\x01" in x for x in calls)


def test_licences(spark, empty):
    mit = "The MIT License.\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    rows = [(1, mit), (2, "text\nLicensed under the Apache License, Version 2.0.\nmore"), (3, "The MIT License."), (4, None), (5, "no licence here")]
    found = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.version, len(r.sentences)) for r in found) == [(1, "MIT", None, 4), (2, "Apache", "2.0", 1)]
    assert license_scan.scan_licences(empty).count() == 0


def test_standard_notices():
    gpl = (
        "Copyright (C) 2020 A. Name\n\nThis program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n\n"
        "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU General Public License for more details.\n"
    )
    apache = (
        "Copyright 2020 A. Name\n\nLicensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\n"
        "Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an \"AS IS\" BASIS,\nWITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\n"
    )
    bsd = (
        "Copyright (c) 2020, A. Name\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n"
    )
    for text, expected in ((apache, ("Apache", "2.0", 3)), (gpl.format(";", ";", 2), ("GPL", "2", 2)), (gpl.format(":", ",", 3), ("GPL", "3", 2)), (bsd, ("BSD", None, 1))):
        assert [(x["licence"], x["version"], len(x["sentences"])) for x in licences(text)] == [expected]
    assert licences("License: released under the MIT License; see below")[0]["licence"] == "MIT"
    assert licences("It is not released under the MIT License.") == licences("Released under the MIT License or not") == []


def test_notices_in_comments_and_quotes():
    for text in ("# Licensed under the Apache License, Version 2.0.", "/*\n * Licensed under the Apache License,\n * Version 2.0.\n */", '"Licensed under the Apache License, Version 2.0."'):
        assert [(x["licence"], x["version"]) for x in licences(text)] == [("Apache", "2.0")]


def test_common_notices():
    cases = {
        "This software is released under the MIT License.": ("MIT", None),
        "Licensed under the GNU General Public License v3.0.": ("GPL", "3.0"),
        "Creative Commons Attribution 4.0 International License": None,
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ("CC-BY", "4.0"),
        "License: CC BY-NC-SA 4.0": ("CC-BY-NC-SA", "4.0"),
        "// SPDX-License-Identifier: MIT": ("MIT", None),
        "SPDX-License-Identifier: GPL-2.0-or-later": ("GPL", "2.0"),
        "# SPDX-License-Identifier: BSD-3-Clause": ("BSD", "3"),
        "Available under CC0 1.0 Universal": ("CC0", "1.0"),
        "A tool (distributed under the terms of the GPLv3) for everyone": ("GPL", "3"),
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ("LGPL", "2.1"),
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": ("MPL", "2.0"),
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ("ISC", None),
        "This software is not released under the MIT License.": None,
        "The license was discussed under the GPL heading.": None,
    }
    for text, expected in cases.items():
        assert [(x["licence"], x["version"]) for x in licences(text)] == ([expected] if expected else []), text


def test_licences_agree_with_a_plain_search():
    """Lines with and without notices, each judged on its own, against all of them in one text."""
    rng = np.random.default_rng(11)
    known = list(license_scan.SENTENCES)
    forms = {license_scan.normalised(s)[0]: name for s, name in license_scan.SENTENCES.items()}
    short = {names[0]: licence for licence, names in license_scan.RULES if len(names) == 1}
    for _ in range(20):
        lines = [str(known[rng.integers(len(known))]) if rng.random() < 0.5 else "plain words about nothing" for _ in range(30)]
        lines = [x for line in lines for x in (line + ".", "and so on.")]
        expected = [short[name] for line in lines if (name := forms.get(license_scan.normalised(line)[0])) in short]
        found = licences("\n".join(lines))
        assert [x["licence"] for x in found] == expected
        assert all("\n".join(lines)[x["first"] : x["last"]] + "." in lines for x in found)


def licences(text):
    return license_scan.find_licences(text, *license_scan.known_forms(license_scan.SENTENCES), {names: licence for licence, names in license_scan.RULES})
