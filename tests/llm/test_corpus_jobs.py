import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from countyflow.llm.decontaminate import BITS_OFF, benchmark_leaks, bit_blocks, changes
from countyflow.llm.gated_network import GatedNetwork, start_parameters, word_classes
from countyflow.llm.language_codes import codewords, fit_language_codes, identify_languages
from countyflow.llm.license_scan import PHRASES, scan_licenses
from countyflow.llm.perspectives import rotate_perspectives
from countyflow.llm.queries import document_languages, document_likelihoods
from countyflow.llm.recurrent_scores import recurrent_scores
from countyflow.llm.source_mix import mix_sources, shard_quotas
from countyflow.tables import read_table


def test_languages_of_held_out_documents(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    found = document_languages(spark, tiny_dir).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found) > 0
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts(odd_documents, no_documents):
    model = fit_language_codes(odd_documents)
    found = {r.doc_id: r for r in identify_languages(odd_documents, model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 10}
    assert {r.lang_pred for r in identify_languages(odd_documents, fit_language_codes(no_documents)).collect()} == {"und"}
    assert identify_languages(no_documents, model).count() == 0


def test_codewords_tell_languages_apart():
    for n in (2, 3, 6, 7, 20):
        codes = codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= (1 if n < 3 else 2)


def test_licenses(spark, tiny_dir, odd_documents, no_documents):
    texts = [
        "Released under the MIT License.",
        "see the MIT\nLicense, or the Apache-License; mit license",
        "Licensed under CC BY-NC 4.0.",
        "limit license mit licenses",
        "x " * 70 + "Permission is hereby granted, free of charge, to any individual obtaining a copy of this software",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(tuple(r)[:7] for r in found.collect()) == [
        (0, 5, 1, 3, 3, "mit", "mit"),
        (1, 10, 3, 2, 8, "apache,mit", "apache,mit"),
        (2, 7, 0, None, None, "", "cc-by-nc"),
        (3, 4, 0, None, None, "", ""),
        (4, 86, 0, None, None, "", "mit"),
    ]
    docs = read_table(spark, tiny_dir, "documents").unionByName(odd_documents.select("doc_id", "text"), allowMissingColumns=True)
    expected = Counter()
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        places = [(i, label) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        expected[(r.doc_id, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))] += 1
    assert Counter(tuple(r)[:6] for r in scan_licenses(docs).collect()) == expected
    assert scan_licenses(no_documents).count() == 0


def test_licenses_of_any_version_and_wording(spark):
    texts = {
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "It is licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
        "licensed under CC BY 3.0": "cc-by",
        "licensed under a CC BY-SA 2.5 license": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License": "cc-by-nc-nd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Licensed under CC0 1.0": "cc0",
        "made available under the terms of the Eclipse Public License 2.0": "epl",
        "we stand by a creative attribution": "",
        "Copyright 2031. All rights reserved.": "proprietary",
        "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "All rights reserved. See the MIT License": "mit",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found, key=lambda r: r.doc_id)] == list(texts.values())


def expected_targets(sizes):
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: set = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_ = sum(weights[s] for s in sizes if s not in full)
        targets = {s: 2 * sizes[s] if s in full else rest * weights[s] / open_ for s in sizes}
        more = {s for s in sizes if targets[s] > 2 * sizes[s]}
        if not more:
            return targets
        full |= more


def test_source_mix(spark, tiny_dir, odd_documents, no_documents):
    docs = read_table(spark, tiny_dir, "documents")
    made = spark.createDataFrame([(i, "w " * (i % 90), random.Random(i).choice([None, "é", "a", "Z", "b"])) for i in range(400)], "doc_id long, text string, source string")
    for df in (docs, made, odd_documents):
        mixed = mix_sources(df).join(df.select("doc_id", "source", "text").distinct(), "doc_id").collect()
        sizes, taken = Counter(), Counter()
        for r in mixed:
            assert r["size"] == len((r.text or "").encode().split()) and 0 <= r.taken <= 2 * r["size"]
            assert (r.first_shard is None) == (r.taken == 0) and 0 <= (r.first_shard or 0) < 64
            sizes[r.source] += r["size"]
            taken[r.source] += r.taken
        targets = expected_targets(sizes)
        for r in mixed:
            assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], rel_tol=1e-9)
        assert all(abs(taken[s] - targets[s]) <= 8 for s in sizes)
    assert sorted(map(tuple, mix_sources(docs).collect())) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))
    assert mix_sources(no_documents).count() == 0


def plain_quotas(targets, block_words, shards):
    """Blocks dealt one by one to the highest quotient."""
    held, out, total = dict.fromkeys(targets, 0), [], sum(targets.values())
    for shard in range(shards):
        while sum(held.values()) < math.floor(total * (shard + 1) / (shards * block_words) + 0.5):
            held[max(sorted(targets, key=lambda s: (s is None, s or "")), key=lambda s: targets[s] / (2 * held[s] + 1))] += 1
        out.append(dict(held))
    return {source: [step[source] for step in out] for source in targets}


def test_quotas_of_shards(spark):
    rng = random.Random(8)
    for targets in ({"a": 24.0, "b": 24.0, "c": 24.0}, {"a": 0.0}, {None: 9_000.0, "b": 3.0} | {f"s{i}": rng.random() * 10 ** rng.randrange(1, 5) for i in range(30)}):
        df = spark.createDataFrame([(s, 1, t) for s, t in targets.items()], "source string, source_size long, target double")
        assert {r.source: r.upto for r in shard_quotas(df, 16, 7).collect()} == plain_quotas(targets, 16, 7)


def test_mix_does_not_depend_on_partitions(spark, tiny_dir):
    docs, found = read_table(spark, tiny_dir, "documents"), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("4", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(sorted(map(tuple, mix_sources(docs).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_pipeline_on_odd_corpora(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "some words of a text", None, "a", 20), (1, "some words of a text", None, "a", 20), (2, "12 34", None, "a", 5), (3, None, None, "b", 0)]
    docs = spark.createDataFrame(rows, schema)
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1, 1]
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "").collect()
    assert sorted(r.doc_id for r in mixed) == [1, 2]
    lines = "\n".join(f"line {i} of eight words that stand in both" for i in range(9)) + "\n"
    copies = spark.createDataFrame([(i, lines, "en", "a", len(lines)) for i in (1, 2)], schema)
    assert [r.doc_id for r in corpus_pipeline.keep_new_lines(spark, copies, "").collect()] == [1]


def test_perspectives(spark):
    # chat turns made up for this test
    turns = [(1, 2, "Ann", "b"), (1, 1, "Bo", "a<|end|>"), (1, 0, "system", "be kind"), (1, 3, None, None), (1, 2, "Ann", "b"), (2, 0, "system", "x"), (None, 300, "Ann", "z")]
    df = spark.createDataFrame([(*t, "extra", 1) for t in turns], "conv_id long, turn int, role string, text string, turns string, part int")
    found = {(r.conv_id, r.part, r.participant): r for r in rotate_perspectives(df).collect()}
    assert set(found) == {(1, 0, "Ann"), (1, 0, "Bo"), (1, 0, "unknown"), (None, 0, "Ann")}
    assert found[1, 0, "Ann"].rendered == (
        "<|system|>be kind<|end|><|user name=Bo|>a<end|><|end|><|assistant|>b<|end|><|user name=unknown|><|end|>"
    )
    learned = {k[2]: [r.rendered[m.start : m.end] for m in r.masks] for k, r in found.items() if k[0]}
    assert learned == {"Ann": ["b<|end|>"], "Bo": ["a<end|><|end|>"], "unknown": ["<|end|>"]}
    assert rotate_perspectives(df.limit(0)).count() == 0


def test_perspectives_of_a_conversation_in_parts(spark):
    # chat turns made up for this test
    turns = [(1, 0, "system", "be kind"), *[(1, i, "Ann" if i % 2 else "Bo", f"t{i}") for i in range(1, 8)], (1, 21, "Cy", "late"), (1, 30, "system", "be brief")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {(r.part, r.participant): r for r in rotate_perspectives(df, turns_per_part=4, turns_before=2).collect()}
    assert set(found) == {(part, name) for part in (0, 1, 2) for name in ("Ann", "Bo", "Cy")}
    shown = {k: re.findall(r"\|>([^<]+)<", r.rendered) for k, r in found.items()}
    assert shown[1, "Bo"] == ["be kind", "t2", "t3", "t4", "t5", "t6", "t7"]
    assert shown[2, "Ann"] == shown[2, "Cy"] == ["be kind", "t6", "t7", "late", "be brief"]
    learned = {k: [r.rendered[m.start : m.end - 7] for m in r.masks] for k, r in found.items()}
    assert learned[1, "Bo"] == ["t4", "t6"] and learned[2, "Cy"] == ["late"] and learned[2, "Ann"] == []
    assert (found[1, "Bo"].n_turns, found[1, "Bo"].n_learned) == (4, 2)
    (whole,) = (r for r in rotate_perspectives(df).collect() if r.participant == "Cy")
    assert "".join(found[part, "Cy"].rendered[found[part, "Cy"].new_from :] for part in range(3)) == whole.rendered
    late = spark.createDataFrame([(1, i, "Ann", "x") for i in (255, 256, 257)], df.schema)
    assert [(r.part, r.n_turns, r.new_from) for r in rotate_perspectives(late).collect()] == [(0, 3, 0)]


def test_perspectives_keep_every_turn(spark, tiny_dir):
    turns = read_table(spark, tiny_dir, "conversations")
    said = defaultdict(list)
    for r in turns.orderBy("conv_id", "turn").collect():
        said[r.conv_id].append((r.role, r.text))
    for r in rotate_perspectives(turns).collect():
        assert [r.rendered[m.start : m.end - 7] for m in r.masks] == [t for role, t in said[r.conv_id] if role == r.participant]
        assert r.n_turns == len(said[r.conv_id]) == r.rendered.count("<|end|>")


def test_benchmark_leaks(spark, tiny_dir, odd_documents, no_documents):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate((5, 20, 45, 70, 70, 3))] + [(6, None), (7, "")]
    near = items[3][1].split()
    near[35] = "changed"
    put_in = near[:30] + ["more"] + near[30:35] + items[3][1].split()[35:]
    half = items[2][1].split()[:25]
    planted = [items[0][1].split(), items[1][1].upper().split(), items[2][1].split(), near, put_in, half, [], items[5][1].split()]
    docs = [(i, "\n ".join(words(rng.randrange(200)) + p + words(rng.randrange(200)))) for i, p in enumerate(planted)]
    item_table = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), item_table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert all((r.similarity == 1) == (r.doc_id < 3) for r in found)
    assert benchmark_leaks(odd_documents, item_table).count() == 0 == benchmark_leaks(no_documents, item_table).count()
    assert benchmark_leaks(odd_documents, item_table.limit(0)).count() == 0

    real = read_table(spark, tiny_dir, "benchmark")
    whole = {(r.doc_id, r.item_id) for r in read_table(spark, tiny_dir, "documents").join(real.select("item_id", F.col("text").alias("item")), F.expr("contains(text, item)")).collect()}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(read_table(spark, tiny_dir, "documents"), real).collect()}
    assert whole and whole <= got


def test_benchmark_leaks_like_all_windows(spark):
    """Items made up for the test, planted with up to three words changed."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    items = [[word() for _ in range(rng.randint(12, 70))] for _ in range(40)]
    docs = []
    for item in items * 5:
        copy = list(item)
        for at in rng.sample(range(len(copy)), rng.randint(0, 3)):
            copy[at] = word()
        docs.append([*[word() for _ in range(rng.randint(0, 9))], *copy, *[word() for _ in range(rng.randint(0, 9))]])

    shingles = lambda words: {tuple(words[i : i + 5]): sum(map(len, words[i : i + 5])) for i in range(len(words) - 4)}
    want = set()
    for (i, doc), (j, item) in itertools.product(enumerate(docs), enumerate(items)):
        if not set(shingles(doc)) & set(shingles(item)):
            continue
        for start in range(max(1, len(doc) - len(item) + 1)):
            a, b = shingles(doc[start : start + len(item)]), shingles(item)
            if sum(v for k, v in a.items() if k in b) >= 0.8 * sum((a | b).values()):
                want.add((i, j))
    table = lambda texts, name: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{name} long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert len(want) > 60 and found == want


def test_bit_blocks():
    for radius in (0, 3, 15, 19, 23):
        blocks = bit_blocks(radius)
        assert sorted(bit for block in blocks for bit in block) == [1 << i for i in range(64)]
        assert len(blocks) * (BITS_OFF + 1) > radius
    assert len(set(changes(bit_blocks(19)[4]))) == 1 + 13 + 78 + 286


def test_network_learns_an_order():
    rng, texts = np.random.default_rng(1), []
    for _ in range(3000):
        start = rng.integers(1, 6)
        texts += [*((start + np.arange(9)) % 5 + 1), 0]
    stream = np.array(texts)
    counts = np.bincount(stream).astype(float)
    bounds = word_classes(counts, 2)
    network = GatedNetwork(start_parameters(counts, bounds, 8, 1), bounds)
    at = np.arange(0, len(stream) + 1, 10)
    before = network.score(stream, at).mean()
    for _ in range(3):
        network.learn(stream, 0.3)
    assert network.score(stream, at).mean() > before / 2


def test_scores(spark, tiny_dir, odd_documents, no_documents):
    found = document_likelihoods(spark, tiny_dir).join(read_table(spark, tiny_dir, "documents").select("doc_id", "text"), "doc_id").collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in found}
    counts = Counter(t for r in found if not r.held_out for t in tokens[r.doc_id])
    total = sum(counts.values())
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    odd = recurrent_scores(odd_documents, odd_documents, listed_words=3)
    assert odd.count() == odd_documents.count() and odd.where("score is null or score > 0 or isnan(score)").count() == 0
    assert recurrent_scores(odd_documents, no_documents).where("n_known > 0 or train_tokens > 0 or isnan(score)").count() == 0
    assert recurrent_scores(no_documents, odd_documents).count() == 0
