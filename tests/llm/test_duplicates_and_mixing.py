"""Exact and near duplicates, components, mixing and packing against brute-force versions."""

import os
import random
import re

import numpy as np
import pytest

from flowguard.llm import components, exact, mixing, packing, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, key string"  # the last two clash with names used inside


def made_up_documents(n=120):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(0, 150)))
        if rows and i % 3 == 0:
            text = (rng.choice(rows)[1] or "") + rng.choice(["", " ", "\n\t", " x"])
        rows.append((i, text, rng.choice(["a", "b", "é", None]), 1, "k"))
    rows += [(n, None, None, None, None), (n + 1, "", "a", 0, ""), (n + 2, " \n", "b", 0, ""), (n + 3, "long " * 30_000, "a", 0, "")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in made_up_documents()}


def test_exact_copies_match_grouping(docs, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(i)
    found = {r.doc_id: r for r in exact.find_copies(docs).collect()}
    assert len(found) == len(texts)
    for ids in groups.values():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        assert {(found[i].keep_id, found[i].group_size, found[i].kept) for i in ids if i != keep} <= {(keep, len(ids), False)}
        assert (found[keep].keep_id, found[keep].group_size, found[keep].kept) == (keep, len(ids), True)
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_texts_that_share_an_id_stay(spark):
    rows = [(1, "alpha beta gamma", "a"), (1, "delta epsilon zeta", "a"), (1, "", "a"), (2, "alpha beta  gamma", "a"), (3, "eta theta iota", "b"), (3, "eta theta iota", "b"), (3, "eta", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    different = ["", "alpha beta gamma", "delta epsilon zeta", "eta", "eta theta iota"]
    for job in (exact.drop_copies, simhash.drop_near_duplicates):
        assert sorted(" ".join(r.text.split()) for r in job(docs).collect()) == different
    mixed = mixing.mix_documents(docs, share=2.0)  # every text with words is read twice
    assert {r.text for r in mixed.collect()} == {text for _, text, _ in rows if text}


def test_minimal_hash_has_one_slot_per_digest():
    rng = np.random.default_rng(1)
    words, strangers = rng.integers(0, 2**64, (5000, 4), np.uint64), rng.integers(0, 2**64, (2000, 4), np.uint64)
    sizes, bits = exact.build_hash(words)
    slots = exact.find_slots(words, sizes, bits)
    assert sorted(slots) == list(range(5000))
    there = exact.find_slots(strangers, sizes, bits)
    ordered = words[np.argsort(slots)]
    assert not (ordered[there[there >= 0]] == strangers[there >= 0]).all(axis=1).any()


def test_near_duplicates_match_all_pairs(docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t, 4) for i, t in texts.items()}
    assert all(found[i].fingerprint % 2**64 == p for i, p in prints.items())
    component = {i: i for i in prints}
    while True:
        better = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if better == component:
            break
        component = better
    assert {i: r.component_id for i, r in found.items()} == component
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(component.values()))


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 30, np.uint64)
    prints = np.unique(base[rng.integers(0, 30, 600)] ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)))
    prints = prints[np.argsort(np.bitwise_count(prints ^ simhash.PIVOTS[0]), kind="stable")]

    def groups(pairs):
        label = list(range(len(prints)))
        for a, b in pairs:
            label = [label[b] if x == label[a] else x for x in label]
        return {tuple(i for i, x in enumerate(label) if x == y) for y in set(label)}

    near = [(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 4]
    assert groups(simhash.link_block(np.zeros(len(prints), np.int64), prints, 4)) == groups(near)


def test_components_of_a_path_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(300, 200), (200, 300), (7, 7)]
    found = {r.node: r.component for r in components.smallest_reachable(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(50)}, 200: 200, 300: 200}
    assert components.smallest_reachable(spark.createDataFrame([], "x long, y long")).count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    rows = mixing.plan_mix(docs).collect()
    again = {r.doc_id: r.positions for r in mixing.plan_mix(docs.repartition(5)).collect()}
    source = {r[0]: r[2] for r in made_up_documents()}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id])) and r.taken <= 2 * r["size"] and r.positions == again[r.doc_id]
        assert all(0 <= p <= 1 for p in r.positions)
        k = source[r.doc_id]
        sizes[k], taken[k], target[k] = sizes.get(k, 0) + r["size"], taken.get(k, 0) + r.taken, r.target
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    longest = {k: max(len(WORD.findall(texts[i])) for i in texts if source[i] == k) for k in sizes}
    assert all(target[k] <= 2 * sizes[k] and abs(taken[k] - target[k]) <= longest[k] for k in sizes)
    level = {k: target[k] / w for k, w in zip(["a", "b", "é", None], (5, 2, 1, 5)) if target[k] < 2 * sizes[k] - 1e-6}
    assert max(level.values()) - min(level.values()) < 1e-6 * max(level.values())


def test_mixed_documents_are_repeated_in_order(docs):
    mixed = mixing.mix_documents(docs)
    taken = {r.doc_id: len(r.positions) for r in mixing.plan_mix(docs).collect()}
    ids = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert mixed.columns == docs.columns and {i: ids.count(i) for i in taken} == taken


def test_documents_without_id_are_mixed(spark):
    docs = spark.createDataFrame([(None if i % 2 else i, f"text number {i}", "a", 1, "k") for i in range(40)], SCHEMA)
    read = [r.text for r in mixing.mix_documents(docs).collect()]
    assert len(read) == 60 and set(read) == {f"text number {i}" for i in range(40)}


def test_documents_stay_when_no_language_is_known(spark):
    import corpus_pipeline
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()} == {1, 4}


def test_pieces_fill_sequences_without_gaps(docs, texts):
    from tokenizers import Tokenizer
    file = packing.tokenizer_path(None, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file, 256).collect()
    lengths, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length <= 256
        ends[r.sequence_id] = r.offset + r.length
        lengths.setdefault(r.doc_id, {})[r.piece] = (r.start, r.length)
    assert max(ends.values()) <= 256
    for i, text in texts.items():
        n = len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        assert [lengths[i][k] for k in range(len(lengths[i]))] == [(s, min(256, n - s)) for s in range(0, n, 256)]


def test_sequences_follow_the_mix(spark):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, "word " * (20 + i % 50), "abc"[i % 3], 1, "k") for i in range(3000)], SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").localCheckpoint()
    due = {}
    for r in mixed.select("doc_id", "mix_position").collect():
        due.setdefault(r.doc_id, []).append(r.mix_position)
    rows = sorted(corpus_pipeline.pack_sequences(spark, mixed, "").collect(), key=lambda r: (r.sequence_id, r.offset))
    assert len(rows) == sum(map(len, due.values()))
    places = {}
    for k, r in enumerate(rows):
        places.setdefault(r.doc_id, []).append(k / len(rows))
    twice = [i for i in due if len(due[i]) == 2]
    assert twice and all(places[i][1] - places[i][0] > 0.1 for i in twice)
    pairs = np.array([pair for i in due for pair in zip(sorted(due[i]), places[i])])
    assert np.corrcoef(pairs.T)[0, 1] > 0.95


def test_exchanges_empty_bins_that_best_fit_leaves():
    sizes = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 5, 5, 4, 3, 2, 1] * 4  # fills 8 bins of 100 exactly
    packed = packing.pack(sizes, 100)
    assert sorted(i for b in packed for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 100 for b in packed) and len(packed) == -(-sum(sizes) // 100)


@pytest.mark.parametrize("job", [exact.find_copies, simhash.near_duplicates, mixing.plan_mix, exact.drop_copies, mixing.mix_documents,
                                 lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_empty_table_and_repeated_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    assert job(spark.createDataFrame([(1, "same words here", None, 1, "k")] * 3 + [(None, "no id", "a", 1, "k")], SCHEMA)).count() > 0
