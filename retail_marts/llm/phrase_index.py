"""Exact phrase and proximity search over a corpus, and test passages found in training text.

The corpus is scanned once into a positional inverted index: one posting (term, doc, pos)
for each place of each term that the searched phrases use. Each scan task writes the
postings of its own documents, so building the index shuffles nothing, whatever the terms'
frequencies. A phrase is looked up from its rarest terms: their postings, each moved back
by the term's offset in the phrase, must meet at one start. What is left is compared with
the text itself. All of it is DataFrame work.

Words are runs of letters, digits and characters beyond ASCII; A-Z, and no others, count as a-z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.tables import fresh_name, ordered_id, stored

WINDOW = 10  # words of a test item that count as a copied passage
SEEKS = 2  # rarest terms whose postings are intersected before texts are compared
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_EDGE = "\uffff"  # a word put before and after each text: its last position gives the text's length
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """A text's words with an edge word at position 0 and after the last."""
    return F.split(F.concat(F.lit(_EDGE + " "), F.coalesce(text, F.lit("")), F.lit(" " + _EDGE)), _BREAKS)


def _lowered(text: Column) -> Column:
    """A-Z, and nothing else, in lower case; the faster function does for texts of ASCII alone."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _folded(words: Column) -> Column:
    """Words with A-Z, and nothing else, in lower case, joined by blanks."""
    return F.translate(F.array_join(words, " "), _UPPER, _LOWER)


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The distinct phrases to search: ``window`` words in a row, or the whole of a shorter item.

    Columns ``phrase_id``, ``phrase``, ``size`` (words) and ``items`` (the ids, as strings).
    An item without words has no phrase; one without an id is left out, since it can't be named.
    """
    words = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words"))
    words = words.select("item", F.slice("words", 2, F.size("words") - 2).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = words.select("item", "words", F.explode(starts).alias("at")).select("item", F.slice("words", F.col("at"), window).alias("words"))
    phrases = phrases.select("item", _folded(F.col("words")).alias("phrase"), F.size("words").alias("size"))
    found = phrases.groupBy("phrase", "size").agg(F.collect_set("item").alias("items"))
    return found.select(F.xxhash64("phrase").alias("phrase_id"), "phrase", "size", "items")


def phrase_terms(phrases: DataFrame) -> DataFrame:
    """Each term of each phrase with its offset: phrase_id, size, offset, term."""
    return phrases.select("phrase_id", "size", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings (doc, tag, term, pos) of the given terms and of each text's edges.

    ``tag`` is the text's hash in 32 bits; it tells apart rows that share an id.
    """
    edge = terms.sparkSession.range(1).select(F.lit(_EDGE).alias("term"))
    wanted = stored(terms.select("term").unionAll(edge).distinct().coalesce(1), "terms")  # stored, so Spark knows its size
    lowered = docs.select(ordered_id(id_col).alias("doc"), F.hash(F.col(text_col)).alias("tag"), _lowered(F.col(text_col)).alias("text"))
    places = lowered.select("doc", "tag", F.posexplode(_words(F.col("text"))).alias("pos", "term"))
    return stored(places.join(wanted, "term").select("doc", "tag", "term", "pos"), "postings")


def phrase_matches(docs: DataFrame, index: DataFrame, phrases: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place of every phrase, exactly: one row per document that has any.

    Columns ``doc``, ``tag`` and ``found``: an array of (at, size, phrase_id), ``at`` being the
    phrase's first word counted from 1.
    """
    seeks = stored(_rarest_terms(index, phrases).coalesce(1), "seeks")
    starts = index.join(seeks, "term").select(
        "doc", "tag", "phrase_id", "size", "needed", "rank", (F.col("pos") - F.col("offset")).alias("at")
    )
    seen = F.bit_or(F.expr("shiftleft(1, rank - 1)")).alias("seen")
    met = starts.where("at > 0").groupBy("doc", "tag", "phrase_id", "size", "needed", "at").agg(seen).where("seen = shiftleft(1, needed) - 1")
    places = met.join(phrases.select("phrase_id", "phrase"), "phrase_id")
    by_text = places.groupBy("doc", "tag").agg(F.collect_list(F.struct("at", "size", "phrase_id", "phrase")).alias("places"))
    texts = docs.select(ordered_id(id_col).alias("doc"), F.hash(F.col(text_col)).alias("tag"), F.col(text_col).alias("text"))
    compared = texts.join(by_text, ["doc", "tag"]).select("doc", "tag", "places", _words(F.col("text")).alias("words"))
    same = F.filter("places", lambda p: _folded(F.slice("words", p["at"] + 1, p["size"])) == p["phrase"])
    found = F.transform(same, lambda p: F.struct(p["at"].alias("at"), p["size"].alias("size"), p["phrase_id"].alias("phrase_id")))
    return compared.select("doc", "tag", found.alias("found")).where(F.size("found") > 0)


def _rarest_terms(index: DataFrame, phrases: DataFrame, seeks: int = SEEKS) -> DataFrame:
    """The terms of each phrase with the fewest postings, as many as are looked up."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("places"))
    rank = F.row_number().over(Window.partitionBy("phrase_id").orderBy(F.coalesce("places", F.lit(0)), "term", "offset"))
    terms = phrase_terms(phrases).join(counts, "term", "left").withColumn("rank", rank).where(F.col("rank") <= seeks)
    return terms.select("term", "phrase_id", "size", "offset", "rank", F.least("size", F.lit(seeks)).alias("needed"))


def near_matches(index: DataFrame, phrases: DataFrame, span: int) -> DataFrame:
    """Documents where all distinct terms of a phrase lie within ``span`` words, in any order.

    Columns ``doc``, ``tag``, ``phrase_id`` and ``at``, where the first such stretch starts. Only
    documents that hold the phrase's rarest term are looked at: around each of its places the
    other terms' postings are intersected.
    """
    terms = phrase_terms(phrases).select("phrase_id", "term").distinct()
    sizes = terms.groupBy("phrase_id").agg(F.count(F.lit(1)).alias("needed"))
    seeks = _rarest_terms(index, phrases, 1).select("phrase_id", "term").distinct()
    hubs = index.join(seeks, "term").select("doc", "tag", "phrase_id", F.col("pos").alias("hub"))
    others = index.join(terms, "term").join(hubs.select("doc", "tag", "phrase_id").distinct(), ["doc", "tag", "phrase_id"])
    # Positions are compared in stretches twice as long as the span, so the join has an equality.
    cell = F.floor(F.col("hub") / span)
    spread = hubs.select("*", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    near = spread.join(others.withColumn("cell", F.floor(F.col("pos") / span)), ["doc", "tag", "phrase_id", "cell"]).where(F.abs(F.col("pos") - F.col("hub")) < span)
    # A stretch starts at a term; it counts when all terms follow within the span.
    starts = near.select("doc", "tag", "phrase_id", "hub", F.col("pos").alias("at")).where("at <= hub").distinct()
    inside = starts.join(near.select("doc", "tag", "phrase_id", "hub", "term", "pos"), ["doc", "tag", "phrase_id", "hub"]).where((F.col("pos") >= F.col("at")) & (F.col("pos") < F.col("at") + span))
    full = inside.groupBy("doc", "tag", "phrase_id", "hub", "at").agg(F.count_distinct("term").alias("n")).join(sizes, "phrase_id").where("n = needed")
    return full.groupBy("doc", "tag", "phrase_id").agg(F.min("at").alias("at"))


def find_test_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Mark training documents that hold a passage of a test item.

    ``items`` has item_id and text. Returns one row per row of ``docs``: ``doc_id``, ``tag``,
    ``n_words``, ``n_hit`` (words inside a passage), ``items`` (sorted ids, as strings) and
    ``contaminated``. A null text has no words; a row without an id is marked like any other.
    """
    phrases = stored(item_windows(items, window=window), "phrases")
    index = build_index(docs, phrase_terms(phrases), id_col, text_col)
    found = phrase_matches(docs, index, phrases, id_col, text_col)
    hits = found.select("doc", "tag", F.explode("found").alias("f")).select("doc", "tag", "f.*")
    hits = hits.join(phrases.select("phrase_id", "items"), "phrase_id")
    words = F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("size") - 1)))
    marked = hits.groupBy("doc", "tag").agg(
        F.size(F.array_distinct(words)).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    lengths = index.where(F.col("term") == _EDGE).groupBy("doc", "tag").agg((F.max("pos") - 1).cast("long").alias("n_words"))
    marks = stored(lengths.join(marked, ["doc", "tag"], "left"), "marks")
    rows = docs.select(F.col(id_col).alias("doc_id"), ordered_id(id_col).alias("doc"), F.hash(F.col(text_col)).alias("tag"))
    return rows.join(marks, ["doc", "tag"]).select(
        "doc_id", "tag", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated")
    )


def drop_test_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows, with all their columns, whose text holds no passage of a test item; null texts stay."""
    phrases = stored(item_windows(items, window=window), "phrases")
    index = build_index(docs, phrase_terms(phrases), id_col, text_col)
    doc, tag = fresh_name(docs, "doc"), fresh_name(docs, "tag")
    found = stored(phrase_matches(docs, index, phrases, id_col, text_col).select(F.col("doc").alias(doc), F.col("tag").alias(tag)).distinct(), "contaminated")
    return docs.join(found, (ordered_id(id_col) == F.col(doc)) & (F.hash(F.col(text_col)) == F.col(tag)), "left_anti")
