"""Scores, encodings, archives and conversations on small rows made up for the test."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retail_marts.llm import capture_index, domain_lm, piece_tokenizer, pu_quality, snapshot_collapse, toxicity

rng = random.Random(5)
COMMON = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(200)]


def prose(words: int) -> str:
    return " ".join(rng.choices(COMMON, k=words)) + "."


def test_toxicity_learns_word_beginnings_and_sees_through_disguise(spark):
    # "zorkel" is a made-up insult.
    toxic = [(f"{prose(20)} zorkel{rng.choice(['', 's', 'ed'])} {prose(20)}", 1) for _ in range(60)]
    rows = toxic + [(prose(40), 0) for _ in range(120)] + [(None, 1), ("x", None)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "zorkel" in lexicon.terms
    tests = [(1, f"{prose(9)} Z0RKЕL {prose(9)}"), (2, prose(30)), (3, None), (4, ""), (5, prose(90_000))]
    docs = spark.createDataFrame([(*t, 1.0) for t in tests], "doc_id long, text string, score double")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert scores[1] > 0.5 > max(scores[n] for n in (2, 3, 4, 5))
    clean = toxicity.keep_clean(docs, lexicon)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {2, 3, 4, 5}


def test_rare_insults_stay_when_many_texts_are_labelled(spark):
    # "zorkel" and "quimbat" are made-up insults.
    toxic = [(f"{prose(5)} {'quimbat' if n < 15 else 'zorkel'} {prose(5)}", 1) for n in range(3000)]
    rows = toxic + [(prose(10), 0) for _ in range(3000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"zorkel", "quimbat"} <= set(lexicon.terms)


def test_labels_without_a_learnable_term_mark_no_text(spark):
    rows = [(prose(20), int(n == 0)) for n in range(6)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(n, t) for n, (t, _) in enumerate(rows)] + [(9, None)], "doc_id long, text string")
    assert not lexicon.terms
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, lexicon).collect())
    assert toxicity.keep_clean(docs, lexicon).count() == 7


def test_harmless_phrases_cancel_a_term():
    lexicon = toxicity.Lexicon({"zorkel": 5.0}, {"zorkel valley"})
    automaton = lexicon.automaton()
    assert toxicity.density("the Zorkel valley road", automaton) == 0
    assert toxicity.density("you zorkel!", automaton) > 0


def test_quality_needs_no_bad_examples(spark):
    junk = lambda: " ".join(f"{w.upper()}!!" for w in rng.choices(COMMON, k=40))
    rows = [(prose(60), n % 2 == 0) for n in range(200)] + [(junk(), None) for _ in range(60)] + [(None, False)]
    texts = spark.createDataFrame([(n, text, n) for n, (text, _) in enumerate(rows)], "doc_id long, text string, measures int")
    marks = spark.createDataFrame([(n, good) for n, (_, good) in enumerate(rows)], "doc_id long, good boolean")
    model = pu_quality.fit(pu_quality.measure_texts(texts).join(marks, "doc_id"), prior=200 / 260)

    def scores(*given):
        docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
        found = pu_quality.score_quality(pu_quality.measure_texts(docs), model).orderBy("doc_id").collect()
        assert [r.doc_id for r in found] == list(range(len(given)))
        return [r.score for r in found]

    assert min(scores(*(prose(60) for _ in range(20)))) > 0.5 > max(scores(*(junk() for _ in range(20))))
    odd = scores(None, "", " \n", prose(50_000))
    assert odd[0] == odd[1] and all(0 <= score <= 1 for score in odd)
    assert scores() == []


def test_quality_without_trusted_texts_is_zero(spark):
    measured = pu_quality.measure_texts(spark.createDataFrame([(None, "a b c"), (1, None)], "doc_id long, text string"))
    model = pu_quality.fit(measured.withColumn("good", F.lit(None).cast("boolean")), prior=0.5)
    assert [r.score for r in pu_quality.score_quality(measured, model).collect()] == pytest.approx([0, 0])


def test_domain_scores_prefer_the_target(spark):
    special = [w + "ix" for w in COMMON[:40]]
    speak = lambda: " ".join(rng.choices(special, k=30))
    rows = [(speak(), True) for _ in range(40)] + [(prose(30), None) for _ in range(200)] + [(None, True)]
    model = domain_lm.fit(spark.createDataFrame(rows, "text string, target boolean"))
    docs = spark.createDataFrame([(1, speak()), (2, prose(30)), (3, None), (4, "  ")], "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, r.gain) for r in domain_lm.score_texts(docs, model).collect()}
    assert found[1][1] > 0 > found[2][1]
    assert found[3] == found[4] == (0, None)


@pytest.mark.parametrize("common", [1, 1 << 19])
def test_domain_scores_equal_a_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(domain_lm, "COMMON", common)
    rows = [(prose(rng.randint(1, 30)) + f" only{n}", n % 4 == 0) for n in range(80)] + [("", True), (None, None)]

    def grams(text):
        words = re.findall(r"\w+|[^\w\s]", (text or "").lower())
        return list(zip(["", *words], words)), words

    counts, held = [Counter(), Counter()], Counter()
    for text, target in rows:
        found = [(kind, g) for kind, part in enumerate(grams(text)) for g in part]
        held.update(set(found))
        for model in counts[: 2 if target else 1]:
            model.update(found)
    total = [sum(n for (kind, _), n in model.items() if kind) for model in counts]
    known = [[g for g in held if g[0] == kind and held[g] > 1] for kind in (0, 1)]

    def loss(model, gram):
        kind, unknown = gram[0], total[model] - sum(counts[model][g] for g in known[gram[0]])
        n = counts[model][gram] if held[gram] > 1 else unknown
        return -math.log((n + 0.5) / (total[model] + 0.5 * (len(known[kind]) + 1)))

    tests = [rows[0][0], rows[3][0] + " " + prose(9), "entirely unseen words"]
    model = domain_lm.fit(spark.createDataFrame(rows, "text string, target boolean"))
    docs = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    for row in domain_lm.score_texts(docs, model).collect():
        pairs, words = grams(tests[row.doc_id])
        gains = [sum(0.5 * (loss(0, g) - loss(1, g)) for g in ((0, pair), (1, word))) for pair, word in zip(pairs, words, strict=True)]
        assert row.gain == pytest.approx(sum(gains) / len(gains))


@pytest.mark.parametrize("common", [1, 1 << 19])
def test_domain_scores_tell_rare_words_apart(spark, monkeypatch, common):
    monkeypatch.setattr(domain_lm, "COMMON", common)  # with 1, nearly all grams are met in the join
    filler = " ".join(f"word{n}" for n in range(2500))
    rows = [(filler, n < 5) for n in range(10)]
    rows += [("quorvexing", True)] * 3 + [("blatrexing", False)] * 3  # made-up words with the same ending
    model = domain_lm.fit(spark.createDataFrame(rows, "text string, target boolean"))
    docs = spark.createDataFrame([(1, "quorvexing"), (2, "blatrexing"), (None, "quorvexing"), (1, "quorvexing"), (1, "")], "doc_id long, text string")
    found = domain_lm.score_texts(docs, model).collect()
    gains = {r.doc_id: r.gain for r in found if r.n_tokens}
    assert gains[1] == gains[None] > 0 > gains[2]
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (1, 0), (1, 1), (1, 1), (2, 1)]


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_encoding_is_lossless_and_best(spark, model_path):
    texts = [None, "", " ", "a", "  two  blanks  ", "a ▁ mark ▁▁", "日本語 \n\t é\u0000 \U0001f600", prose(200), "x" * 5000, prose(30_000)]
    rows = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)], "doc_id long, text string, ids int")
    model = piece_tokenizer.PieceModel.load(model_path)
    for row in piece_tokenizer.encode_texts(rows, model_path).collect():
        assert row.lossless and piece_tokenizer.decode(row["ids"], model) == (texts[row.doc_id] or "")

    def best(word):  # every split, without sharing anything between words
        scores = [0.0]
        for end in range(1, len(word) + 1):
            scores.append(max([scores[end - 1] + model.unknown] + [scores[s] + model.ids[word[s:end]][0] for s in range(end) if word[s:end] in model.ids]))
        return scores[-1]

    words = ["the", "there", "therefore", "theremin", "ab", "abc", "日a", ""]
    for word, ids in piece_tokenizer.best_pieces(words, model).items():
        ids = [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)]
        if "日" not in word:
            assert sum(model.scores[i] for i in ids) == best(piece_tokenizer.MARK + word)


def test_archives_give_back_every_page(spark):
    page = "<p>é</p>" * 20
    rows = [(n, f"http://www.site{n % 7}.example.com:80/{n}?q=ü {n}", f"{page}{n % 400}") for n in range(1200)]
    rows += [(5000, None, None), (5001, "", ""), (5002, "not an address", "small"), (5003, "http://[bad", "small"), (None, "http://a.example", page), (5004, "http://a.example", page)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    _, index = capture_index.archive_pages(pages)
    found = {r.page_id: tuple(r)[1:] for r in capture_index.read_captures(pages, index).collect()}
    first = {}
    for number, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(html or "", number)
    want = {}
    for number, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != number
        want[number] = len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None
    assert found == want
    one = capture_index.read_captures(pages.where("page_id = 3"), index).collect()
    assert [r.page_id for r in one] == [3]
    _, empty = capture_index.archive_pages(pages.limit(0))
    assert capture_index.read_captures(pages, empty).count() == 0


def test_only_the_longest_snapshots_stay(spark):
    # Made-up chat turns.
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", ""), (None, "bye")]
    logged = {1: chat[:1], 2: chat[:2], 3: chat, 4: chat, 5: chat[1:], 6: [("user", "hi"), ("assistant", "no")], 7: [("user", "")], 8: [("user", None), ("x", "y")]}
    rows = [(c, t, *turn, 0) for c, turns in logged.items() for t, turn in enumerate(turns)] + [(6, 0, "user", "hi", 0), (None, 0, "user", "hi", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    found = {r.conv_id: (r.n_turns, r.n_collapsed) for r in snapshot_collapse.maximal_conversations(turns).collect()}
    assert found == {3: (5, 1), 5: (4, 0), 6: (2, 0), 7: (1, 0), 8: (2, 0)}
    text = snapshot_collapse.maximal_conversations(turns.where("conv_id = 2")).first().rendered
    assert text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    odd = spark.createDataFrame([(9, 3, "b", "2"), (9, None, "a", "1"), (9, 3, "b", "2"), (9, 10, None, "3")], "conv_id long, turn long, role string, text string")
    (row,) = snapshot_collapse.maximal_conversations(odd).collect()
    assert (row.n_turns, [row.rendered.index(text) for text in "123"]) == (3, sorted(row.rendered.index(text) for text in "123"))
    assert snapshot_collapse.maximal_conversations(turns.limit(0)).count() == 0
