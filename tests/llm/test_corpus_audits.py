"""Manifests, filter overlaps and secret scans against plain Python versions, on rows made up for the test."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from retail_marts.llm import filter_audit, merkle_manifest, secret_scan

rng = random.Random(11)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# -- manifests -----------------------------------------------------------------------


def levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][n : n + 8])) for n in range(0, len(found[-1]), 8)])
    return found


def siblings(found: list[list[str]], at: int) -> list[tuple[str, str]]:
    path = []
    for level in found[:-1]:
        start = at // 8 * 8
        path.append(("".join(level[start:at]), "".join(level[at + 1 : start + 8])))
        at //= 8
    return path


def expected_manifest(rows: list[tuple]) -> list[tuple]:
    parts = {part: sorted((r for r in rows if r[1] == part), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for part in {r[1] for r in rows}}
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [levels([r[2] for r in parts[p]]) for p in order]
    top = levels([t[-1][0] for t in trees])
    found = []
    for n, part in enumerate(order):
        for at, (doc, _, leaf, copy) in enumerate(parts[part]):
            path, node = siblings(trees[n], at) + siblings(top, n), copy or leaf
            for left, right in path:
                node = sha(left + node + right)
            found.append((doc, leaf, trees[n][-1][0], top[-1][0], sha("".join(a + b for a, b in path)), node, node == top[-1][0]))
    return sorted(found, key=str)


def manifest(spark, rows: list[tuple]) -> list[tuple]:
    digests = spark.createDataFrame(rows, "id long, part string, leaf string, copy string")
    return sorted(map(tuple, merkle_manifest.verify_copies(digests).collect()), key=str)


def test_manifest_proves_each_document_and_finds_changed_copies(spark):
    rows = [(n, rng.choice(["en", "de", "é", "", None]), sha(f"{n}"), sha("changed") if n % 5 == 0 else None) for n in range(300)]
    rows += [(7, "en", sha("same id"), None), (None, "en", sha("no id"), None), (900, "alone", sha("900"), None)] + rows[:1]
    found = manifest(spark, rows)
    assert found == expected_manifest(rows)
    assert sum(not r[-1] for r in found) == 61


def test_manifest_of_many_runs_equals_that_of_one(spark, monkeypatch):
    rows = [(n, "en" if n % 3 else f"part {n}", sha(f"{n}"), None if n % 7 else sha("changed")) for n in range(700)]
    monkeypatch.setattr(merkle_manifest, "LEVELS", 1)  # runs of 8 leaves: three logs for the large part, three for the parts' roots
    monkeypatch.setattr(merkle_manifest, "RUN", 8)
    assert manifest(spark, rows) == expected_manifest(rows)


def test_manifest_of_one_or_no_document(spark):
    assert manifest(spark, [(1, None, sha("a"), None)]) == [(1, sha("a"), sha("a"), sha("a"), sha(""), sha("a"), True)]
    assert manifest(spark, []) == []


def test_leaf_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.range(1).select(merkle_manifest.leaf_digest(F.lit(12), F.lit(None).cast("string"), F.lit(""), F.lit("é:"))).first()
    assert row[0] == sha("2:12-0:3:é:")


# -- filters -------------------------------------------------------------------------


def expected_audit(docs: list[tuple], labels: dict) -> set[tuple]:
    seen, rows = set(), []
    for doc, part, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        rows.append((part or "", {f for f in fails if fails[f]}, *labels.get(doc, (0, 0))))
    found, totals = [], Counter()
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                redundant = sum(f in r[1] for r in own) - len(gone)
                totals[part, f] += len(gone)
                alone = sum(r[1] == {f} for r in own)
                found.append((part, "".join(order), step, len(left), len(gone), redundant, alone, sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)))
    return {(*r, totals[r[0], r[1][r[2] - 1]]) for r in found}


def test_filter_audit_equals_running_every_order(spark):
    words = [f"w{n}" for n in range(150)]
    texts = [" ".join(rng.sample(words, 120)), " ".join(rng.choices(words[:40], k=120)), "A SHOUT " * 60, "a # b", "", None, " ".join(rng.sample(words, 110)) + " é|"]
    docs = [(n, rng.choice(["en", "de", "", None]), rng.choice(texts)) for n in range(200)] + [(None, "en", texts[0])]
    docs += [(500 + n, "en", " ".join(rng.sample(words, 101)) + "\x0b\x1c") for n in range(20)]
    labels = {n: (rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 520, 2)}
    given = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, lang string, text string, digest string")
    marks = spark.createDataFrame([(n, *v) for n, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.count_failures(given, marks.unionAll(marks)))
    assert {tuple(r) for r in found.collect()} == expected_audit(docs, labels)
    assert filter_audit.audit_orders(filter_audit.count_failures(given.limit(0), marks)).count() == 0


def test_each_edge_counts_the_orders_along_it():
    orders = filter_audit.edge_orders(4)
    seen = Counter()
    for order in permutations(range(4)):
        state = 0
        for n in order:
            seen[state, 1 << n] += 1
            state |= 1 << n
    assert orders == seen


def test_long_texts_are_measured_in_pieces(monkeypatch):
    text = " ".join(f"w{n % 90}" for n in range(5000)).encode()
    whole = filter_audit.failed_alone(text)
    monkeypatch.setattr(filter_audit, "PIECE", 100)
    assert filter_audit.failed_alone(text) == whole == 2


# -- secrets: all keys and passwords are made up ---------------------------------------

PATTERNS = [
    (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12),
    (re.compile("(AKIA[A-Z0-9]+)"), 18),
    (re.compile("([0-9a-f]+)"), 16),
    (re.compile("(-----BEGIN [A-Z ]*PRIVATE KEY-----)"), 0),
]


def expected_spans(text: str) -> list[tuple]:
    found = [(m.start(), n, m.end()) for n, (pattern, least) in enumerate(PATTERNS) for m in pattern.finditer(text) if len(m[1]) >= least]
    return [(secret_scan.RULES[n].kind, start, end) for start, n, end in sorted(found)]


def test_secrets_are_the_leftmost_matches_of_every_rule(spark):
    parts = ["password", "PassWd", "secret", "token", "api_key", '"', "'", " ", ":", "=", "AKIA", "abc0123", "ABCDEFGH01", "0123456789abcdef", "x", "Zq+/", "\n", "é", "ſ", "😀", "-----BEGIN ", "RSA ", "PRIVATE KEY-----"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 16))) for _ in range(5000)] + ["", "0" * 100_000, "token=secret: 'abcdefghijkl'"]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)] + [(None, None, "x")], "doc_id long, text string, spans string")
    found = secret_scan.find_secrets(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert [tuple(s) for s in row.spans] == expected_spans(texts[row.doc_id] if row.doc_id is not None else "")
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_own_rules_with_bounded_repeats_and_choices(spark):
    docs = spark.createDataFrame([(1, "id-12 ID-1234567 no-1 id-")], "doc_id long, text string")
    rules = (secret_scan.Rule("id", "(?i:id|no)-[0-9]{2,4}"),)
    assert [tuple(s) for s in secret_scan.find_secrets(docs, rules).first().spans] == [("id", 0, 5), ("id", 6, 13)]
    with pytest.raises(ValueError):
        secret_scan.Scanner((secret_scan.Rule("edge", r"\bid"),))
