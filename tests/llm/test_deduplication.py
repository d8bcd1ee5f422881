"""Duplicate removal against brute force, on small rows made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash

from retail_marts.llm import grid_join, phrase_index, simhash_dedup, suffix_dedup

rng = random.Random(7)
VOCABULARY = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=words))


PASSAGE, ITEM = prose(60), prose(25)
LONG = prose(30_000)
TEXTS = [
    (1, prose(80)), (2, f"{prose(30)} {PASSAGE} {prose(20)}"), (3, f"{PASSAGE} {prose(9)}"), (4, ""), (5, None), (6, "   \n"),
    (7, f"{prose(12)}. {ITEM.upper()}! {prose(40)}"), (8, "ha " * 200), (9, LONG), (10, f"{LONG[5000:9000]}{PASSAGE}"),
    (11, "one"), (12, PASSAGE[:99]), (None, f"{PASSAGE} x"), (13, " ".join(ITEM.split()[3:13])), (7000, prose(80)),
]
TEXTS += [(20 + n, f"{TEXTS[0][1]}{' end' * (n % 2)}") for n in range(9)]
TEXTS += [TEXTS[1], TEXTS[1], (3, "another text under an id that is taken " * 5)]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    rows = [(*t, "x", n, True, 0) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, tag int, open boolean, doc int").repartition(5)


def removed_bytes(rows):
    seen, out = {}, {}
    for doc, text in sorted({(2**63 - 1 if d is None else d, (t or "").encode()) for d, t in rows}):
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if seen.setdefault(text[at : at + 100], (doc, at)) < (doc, at):
                gone[at : at + 100] = b"\1" * 100
        out[doc, text] = bytes(b for b, g in zip(text, gone, strict=True) if not g), len(re.findall(b"\x01+", bytes(gone)))
    return out


def test_repeated_strings_go_and_first_ones_stay(docs):
    single = [t for t in TEXTS if t[0] != 3]  # ids with two texts are ordered by position alone
    want = removed_bytes(single)
    found = suffix_dedup.remove_repeats(docs.where("doc_id is null or doc_id != 3")).select("row.doc_id", "row.kept", "n_bytes", suffix_dedup.F.col("kept").alias("rest"), "n_spans").collect()
    assert len(found) == len(single)
    rest = {(2**63 - 1 if r.doc_id is None else r.doc_id): (bytes(r.rest), r.n_spans) for r in found}
    assert rest == {doc: value for (doc, _), value in want.items()}


def test_runs_that_differ_in_any_bit_of_their_identifiers_stay():
    idents = np.array([(5 << 32) + n for n in range(4)], dtype=np.uint64)
    place = suffix_dedup._packed(np.zeros(4, dtype=np.int64), np.ones(4, dtype=np.int64), np.zeros(4, dtype=np.int64))
    rows = suffix_dedup.batches_of(suffix_dedup._rows(np.full(4, 9, dtype=np.uint64), idents, np.arange(4), place))
    assert all(all(batch["open"].to_pylist()) for batch in suffix_dedup._settled(rows))


def test_cutting_repeats_keeps_rows_and_columns(docs):
    cut = suffix_dedup.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert cut.count() == len(TEXTS)
    assert suffix_dedup.cut_repeats(docs.limit(0)).count() == 0


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    least = list(ids)
    while True:
        new = [min(least[j] for j in range(len(ids)) if j == i or linked[i][j]) for i in range(len(ids))]
        if new == least:
            return least
        least = new


def test_near_duplicates_match_all_pairs(docs):
    prints = [fingerprint(t) for _, t in TEXTS]
    linked = [[(a ^ b).bit_count() <= 4 for b in prints] for a in prints]
    least = groups([2**63 if d is None else d for d, _ in TEXTS], linked)
    want = sorted((str(d), f"{p:016x}", c) for (d, _), p, c in zip(TEXTS, prints, least, strict=True) if c < 2**63)
    found = [r for r in simhash_dedup.near_duplicates(docs).collect() if r.component_id is not None]
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == want
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({c for (d, _), c in zip(TEXTS, least, strict=True) if d == c})


def test_trie_pairs_find_every_close_value():
    base = np.array([rng.getrandbits(64) for _ in range(30)], dtype=np.uint64)
    flips = np.array([sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(600)], dtype=np.uint64)
    values = np.unique(np.repeat(base, 20) ^ flips)
    pairs = simhash_dedup.trie_pairs(values, np.array([0]), np.array([len(values)]), 4)
    found = {(min(i, j), max(i, j)) for a, b in pairs for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    assert found == {(i, j) for j in range(len(values)) for i in range(j) if (int(values[i]) ^ int(values[j])).bit_count() <= 4}


def test_components_of_a_long_chain(spark):
    from retail_marts.llm.tables import components

    links = [(n, n + 1) for n in range(100, 140)] + [(7, 3), (3, 7), (None, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(100, 141)} | {3: 3, 7: 3}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_test_passages_match_a_plain_search(spark, docs):
    items = [(1, ITEM), (2, "One"), (3, ""), (4, None), (10, ITEM), (None, PASSAGE), (5, TEXTS[1][1][:60])]
    windows = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - 9) if words and item else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(item))
    want = []
    for doc, text in TEXTS:
        words, hit, found = words_of(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= names
        want.append((str(doc), len(words), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    marked = phrase_index.find_test_passages(docs, table).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r["items"])) for r in marked) == sorted(want)
    clean = phrase_index.drop_test_passages(docs, table)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not w[2] for w in want)
    assert phrase_index.find_test_passages(docs, table.limit(0)).where("contaminated").count() == 0


def test_only_ascii_capitals_are_folded(spark):
    # Lower-casing would turn the first word's last letter into another one, depending on the sign behind it.
    docs = spark.createDataFrame([(1, "x ΟΔΟΣ.ΑΒΓ ABC"), (2, "οδοσ αβγ abc")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ΟΔΟΣ ΑΒΓ abc")], "item_id long, text string")
    assert {r.doc_id: r.n_hit for r in phrase_index.find_test_passages(docs, items).collect()} == {1: 3, 2: 0}


def test_terms_near_each_other_in_any_order(spark):
    texts = spark.createDataFrame([(1, "red x green y blue"), (2, "blue green red"), (3, "red a b c d e green blue"), (4, "red green")], "doc_id long, text string")
    phrases = phrase_index.item_windows(spark.createDataFrame([(1, "red green blue")], "item_id long, text string"))
    index = phrase_index.build_index(texts, phrase_index.phrase_terms(phrases))
    assert {(r.doc, r["at"]) for r in phrase_index.near_matches(index, phrases, 5).collect()} == {(1, 1), (2, 1)}


def test_vectors_match_all_pairs(spark):
    numbers = np.random.default_rng(3)
    base = numbers.normal(size=(40, 16))
    near = [b + numbers.normal(size=16) * s for b in base for s in (0, 0.05, 0.15, 0.25)]
    vectors = [(n, v.tolist()) for n, v in enumerate(near)] + [(1000 + n, near[0].tolist()) for n in range(5)]
    odd = [None, [], [0.0] * 16, [None, *near[0][1:].tolist()], [float("nan"), *near[0][1:].tolist()], [float("inf")] * 16, [1.0, 2.0]]
    rows = vectors + [(2000 + n, v) for n, v in enumerate(odd)]
    units = np.array([v for _, v in vectors]) / np.linalg.norm([v for _, v in vectors], axis=1)[:, None]
    linked = units @ units.T >= 0.95
    ids = [n for n, _ in vectors]
    want = [(i, int(row.sum()) - 1, c, i == c) for i, row, c in zip(ids, linked, groups(ids, linked), strict=True)] + [(2000 + n, 0, 2000 + n, True) for n in range(len(odd))]
    found = grid_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == want
    assert max(w[1] for w in want) > 5
    assert grid_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
