import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from deliverylens.llm import decontamination, licenses, pseudo_likelihood, quality


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_leaks_match_brute_force(spark, made_up, odd_texts):
    items = [(i, made_up(i, 14)) for i in range(12)]
    items += [(50, "short item"), (51, "a"), (52, None), (53, "..."), (54, items[0][1]), (None, made_up(60, 20)), (55, "b a b a b a b a b a b a")]
    rng = np.random.default_rng(0)
    texts = [*odd_texts, items[0][1].upper(), "x, ".join(items[1][1].split()), "a b " * 12, "some Short: ITEM here"]
    for i in range(60):
        words = items[i % 12][1].split()
        cut = int(rng.integers(0, 8))
        texts.append(f"{made_up(100 + i, 15)} {' '.join(words[cut:cut + int(rng.integers(6, 14))])}. {made_up(200 + i, 5)}")
    windows = defaultdict(set)
    for item, text in items:
        words = _words(text)
        if words and item is not None:
            size = min(10, len(words))
            for i in range(len(words) - size + 1):
                windows[tuple(words[i:i + size])].add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("leaks", F.lit(1))
    for a_pass in (1_000, 5):
        for row in decontamination.find_leaks(documents, benchmark, items_a_pass=a_pass).collect():
            words, hit, found = _words(texts[row["doc_id"]]), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if owners := windows.get(tuple(words[i:i + size])):
                        found |= owners
                        hit.update(range(i, i + size))
            leaks = row["leaks"]
            assert leaks["n_words"] == len(words) and leaks["items"] == sorted(found)
            assert {i for s in leaks["spans"] for i in range(s["start"], s["stop"])} == hit
    assert all(not r["leaks"]["items"] for r in decontamination.find_leaks(documents, benchmark.where("false")).collect())


def test_long_items_are_searched_in_pieces(spark, made_up):
    items = [("1", made_up(1, 900)), ("2", made_up(2, 12)), ("3", "two words")]
    benchmark = spark.createDataFrame(items, "item string, text string").selectExpr("item", "cast(text as binary) as text")
    parts = decontamination.pieces(benchmark, 10, 40).collect()
    assert max(p["n_words"] for p in parts) <= 40 and len(parts) > 20
    words = items[0][1].split()
    # Every run of ten words of the long item is a document.
    documents = spark.createDataFrame([(i, " ".join(words[i:i + 10])) for i in range(891)], "doc_id long, text string")
    found = decontamination.find_leaks(documents, benchmark, item_col="item", words_a_pass=300).collect()
    assert len(found) == 891 and all("1" in r["leaks"]["items"] for r in found)


def test_quality_is_learned_and_scored(spark, made_up, odd_documents):
    # Poor texts are made up of words with signs behind them.
    def poor(i):
        return made_up(i, 40).replace(" ", "%%% " if i % 2 else " | ")

    rows = [(i, made_up(i, 40) if i % 3 else poor(i), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "x", 7), (None, None, 1)], "doc_id long, text string, quality int")
    weights = quality.train(table.where("doc_id < 250 or doc_id > 800 or doc_id is null"))
    held_out = table.where("doc_id between 250 and 399").select("quality", quality.score(F.col("text"), weights).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == r["quality"] for r in held_out]) > 0.95
    scores = [r["s"] for r in odd_documents.select(quality.score(F.col("text"), weights).alias("s")).collect()]
    assert len(scores) == 17 and all(0 <= s <= 1 for s in scores)
    none = quality.train(table.where("false"))
    assert {r["s"] for r in odd_documents.select(quality.score(F.col("text"), none).alias("s")).collect()} == {0.5}


def test_likelihood_prefers_the_order_of_the_corpus(spark, odd_documents):
    # A made-up language in which every word has a fixed successor most of the time.
    rng = np.random.default_rng(3)

    def text(n):
        word, out = int(rng.integers(30)), []
        for _ in range(n):
            out.append(f"w{word}")
            word = (word * 7 + 3) % 30 if rng.random() < 0.9 else int(rng.integers(30))
        return out

    corpus = spark.createDataFrame([(" ".join(text(300)),) for _ in range(400)] + [(None,)], "text string").repartition(2)
    vocabulary = pseudo_likelihood.count_words(corpus)
    assert vocabulary.words.agg(F.sum("n")).first()[0] == 120_000
    weights = pseudo_likelihood.train(corpus, vocabulary)

    def scores(table):
        return {r["doc_id"]: r for r in pseudo_likelihood.score(table, vocabulary, weights).collect()}

    fresh = [text(200) for _ in range(20)]
    good = scores(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(fresh)], "doc_id int, text string"))
    jumbled = scores(spark.createDataFrame([(i, " ".join(rng.permutation(t))) for i, t in enumerate(fresh)], "doc_id int, text string"))
    assert all(good[i]["log_likelihood"] > jumbled[i]["log_likelihood"] + 20 for i in range(20))
    texts = [r["text"] for r in odd_documents.select("text").collect()]
    odd = scores(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert len(odd) == len(texts)
    for i, row in odd.items():
        n = len((texts[i] or "").encode().split())
        assert row["n_words"] == n and (row["log_likelihood"] < 0 if n else row["log_likelihood"] == 0)
    # Every row keeps its place, whatever its id and other columns.
    repeated = pseudo_likelihood.score(odd_documents, vocabulary, weights).collect()
    assert sorted(r["n_words"] for r in repeated) == sorted(len((r["text"] or "").encode().split()) for r in odd_documents.collect())
    empty = odd_documents.where("false")
    nothing = pseudo_likelihood.count_words(empty)
    start = pseudo_likelihood.train(empty, nothing)
    assert nothing.words.count() == 0 and np.isfinite(start).all()
    assert pseudo_likelihood.score(empty, nothing, start).count() == 0
    assert all(np.isfinite(r["log_likelihood"]) for r in pseudo_likelihood.score(odd_documents, nothing, start).collect())


def test_rare_and_unseen_words_are_told_apart(spark):
    # A made-up corpus with more different words than tasks hold.
    corpus = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i * 2_000, i * 2_000 + 2_000)) + " often" * 50) for i in range(50)], "doc_id long, text string")
    vocabulary = pseudo_likelihood.count_words(corpus)
    assert vocabulary.words.count() == 100_001 and len(vocabulary.counts.words) == pseudo_likelihood.HELD
    assert {r["word"]: r["n"] for r in vocabulary.words.where("n > 1").collect()} == {b"often": 2_500}
    tried = ["often", "w7", "w99999", "nowhere", "nowhere nowhere"]
    table = spark.createDataFrame(list(enumerate(tried)), "doc_id long, text string")
    start = pseudo_likelihood.Network(vocabulary.counts).flat
    often, rare, last, unseen, two = (r["log_likelihood"] for r in sorted(pseudo_likelihood.score(table, vocabulary, start).collect()))
    # An untrained network gives every word its share of the corpus.
    total = vocabulary.counts.n[:pseudo_likelihood.FREQUENT].sum() + vocabulary.counts.rest.sum()
    assert np.allclose([often, rare, last, unseen, two], np.log([2_500 / total, 1 / total, 1 / total, 0.5 / total, 0.25 / total**2]), atol=1e-3)


def _number(word, vocabulary):
    """A word's factors and its number as a neighbour, one word at a time."""
    own = vocabulary.counts.words[:pseudo_likelihood.FREQUENT].to_pylist()
    if word in own:
        return [own.index(word)] * 2, 1 + own.index(word)
    size = pseudo_likelihood.FACTORS
    factors = [len(own) + zlib.crc32(word[:3]) % size, len(own) + size + zlib.crc32(word[-3:]) % size]
    return factors, 1 + len(own) + zlib.crc32(word) % pseudo_likelihood.NEIGHBOURS


def test_every_word_has_a_probability_that_reads_the_context(spark):
    # A made-up corpus: 3,000 rare words in pairs that always stand together, among common ones.
    rng = np.random.default_rng(5)
    pairs = [(f"north{i:04}", f"south{i:04}") for i in range(1_500)]
    lines = []
    for k in range(12):
        for a, b in pairs:
            side = ("up", a) if k % 2 else ("down", b)
            lines.append(" ".join([*rng.choice(["one", "two", "three"], 2), *side, side[0]]))
    corpus = spark.createDataFrame([(i, " ".join(lines[i::40])) for i in range(40)], "doc_id long, text string").repartition(2)
    corpus = corpus.union(spark.createDataFrame([(40, "b ab a é 漢 x")], "doc_id long, text string"))
    vocabulary = pseudo_likelihood.count_words(corpus)
    weights = pseudo_likelihood.train(corpus, vocabulary, rounds=8)
    tried = [f"one two up {word} up one two" for word in ("north0907", "south0907", "north0908", "nowhere")]
    table = spark.createDataFrame(list(enumerate(tried)), "doc_id long, text string")
    fits, swapped, other, unseen = (r["log_likelihood"] for r in sorted(pseudo_likelihood.score(table, vocabulary, weights).collect()))
    assert fits > swapped + 0.5 and fits != other and unseen < min(fits, other) - 1
    # The probabilities of all words, and the share kept for unseen ones, add up to 1 between any neighbours.
    network = pseudo_likelihood.Network(vocabulary.counts, weights)
    words = {bytes(r["word"]): r["n"] for r in vocabulary.words.collect()}
    around = [_number(w, vocabulary)[1] for w in (b"one", b"up", b"up", b"south0003")]
    factors = np.array([_number(w, vocabulary)[0] for w in words])
    found = np.exp(network.log_probability(np.tile(around, (len(words), 1)), factors))
    own, size = pseudo_likelihood.FREQUENT, pseudo_likelihood.FACTORS
    every = np.array([[own + i // size, own + size + i % size] for i in range(size**2)])
    kept = np.exp(network.log_probability(np.tile(around, (size**2, 1)), every)).sum() * pseudo_likelihood.UNSEEN
    assert abs(found @ np.array(list(words.values())) + kept - 1) < 1e-3


def test_licenses_by_sentences_and_rules(spark, made_up, odd_documents):
    grant, condition = licenses.SENTENCES["mit-grant"][0], licenses.SENTENCES["mit-condition"][0]
    wrapped = "\n".join(f"# {line}" for line in re.findall(r".{1,60}(?:\s|$)", f"{grant}: {condition}."))
    # Statements put together for the test.
    cases = {
        f"{made_up(1)}.\nReleased under the MIT License.\n{made_up(2)}": ["MIT"],
        wrapped: ["MIT"],
        f"{grant}:\n\none\ntwo\nthree\n{condition}.": [],
        "Copyright (c) 2020 Some Body\nAll rights reserved.": ["all-rights-reserved"],
        "LICENSED UNDER CC BY-NC 4.0! Licensed under the Apache License, Version 2.0.": ["CC-BY-NC-4.0", "Apache-2.0"],
        "We talked about the MIT License yesterday. It was licensed under protest.": [],
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the"
        " License. You may obtain a copy of the License at http://a.example": ["Apache-2.0"],
    }
    table = spark.createDataFrame([(text,) for text in cases], "text string")
    for row in table.select("text", licenses.licenses(F.col("text")).alias("found")).collect():
        assert [f["license"] for f in row["found"]] == cases[row["text"]]
        assert all(0 <= f["start"] < f["stop"] <= len(row["text"]) for f in row["found"])
    assert all(r["f"] == [] for r in odd_documents.select(licenses.licenses(F.col("text")).alias("f")).collect())


def test_common_license_headers():
    free = "is free software; you can redistribute it and/or\n * modify it under the terms of the GNU"
    by = "as published by\n * the Free Software Foundation; either version"
    later = "of the License, or\n * (at your option) any later version."
    cases = {
        f"/* This program {free} General Public License\n * {by} 2 {later}": ["GPL-2.0-or-later"],
        f"/* This program {free} General Public License\n * {by} 3 {later}": ["GPL-3.0-or-later"],
        f"/* This library {free} Lesser General Public\n * License {by} 2.1 {later}": ["LGPL-2.1-or-later"],
        f"/* Foo {free} Affero General Public License\n * {by} 3 {later}": ["AGPL-3.0-or-later"],
        f"/* Foo {free} General Public License version 2 as\n * published by the Free Software Foundation.": ["GPL-2.0-only"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "// SPDX-License-Identifier: (MIT OR GPL-2.0+) */": ["MIT", "GPL-2.0-or-later"],
        "# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0-only WITH Classpath-exception-2.0"],
        "Foo is released under the MIT License.": ["MIT"],
        "Foo and its tools are licensed\nunder the terms of the GNU GPL v3 or later, see COPYING.": ["GPL-3.0-or-later"],
        "Ask whether Foo is released under the MIT License.": [],
        "Foo is not released under the MIT License.": [],
    }
    scanner = licenses.Scanner()
    for text, expected in cases.items():
        found = scanner.licenses(text)
        assert [name for name, _, _ in found] == expected, text
        assert all(0 <= start < stop <= len(text) for _, start, stop in found)


def test_whole_license_texts():
    # The openings of public licence texts, with their usual layout.
    grant, source, binary, endorse = (licenses.SENTENCES[f"bsd-{x}"][0] for x in ("grant", "source", "binary", "endorse"))
    wrapped = binary.replace("notice, ", "notice,\n   ")
    two = f"{grant}:\n\n1. {source}.\n\n2. {wrapped}.\n"
    cases = {
        two: ["BSD-2-Clause"],
        f"{two}\n3. {endorse}.\n": ["BSD-3-Clause"],
        f"{grant}:\n* {source}.\n* {binary}.\n* {endorse}.": ["BSD-3-Clause"],
        f"{grant}.": ["BSD"],
        "          Apache License\n     Version 2.0, January 2004\n  http://www.apache.org/licenses/\n": ["Apache-2.0"],
        "   GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n": ["GPL-3.0-only"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999": ["LGPL-2.1-only"],
        "Code released under the MIT License.": ["MIT"],
        "All code and docs licensed under the Apache License 2.0": ["Apache-2.0"],
        "The first version was released under the MIT License.": [],
        "No code released under the MIT License.": [],
        "They read the GNU General Public License.": [],
    }
    scanner = licenses.Scanner()
    for text, expected in cases.items():
        assert [name for name, _, _ in scanner.licenses(text)] == expected, text
