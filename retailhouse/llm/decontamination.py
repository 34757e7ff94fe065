"""Find benchmark items inside documents, also when a few of their words were changed.

Documents are compared with an item in windows of the item's length. The SimHash
fingerprint of a window is looked up among those of the items by blocks: two
fingerprints that differ in at most RADIUS bits agree in at least one of
RADIUS + 1 blocks, so the lookup misses none within the radius. Candidates are
verified by the exact similarity of their five-word shingles, weighted with their
length in characters.

A window below the similarity that is asked for without any shingle of an item
cannot pass, so windows are only cut where a document and an item share a shingle,
aligned to it. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.simhash import block_keys, near_bits, with_simhash
from retailhouse.llm.scratch import without_ids, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
#: Shingles of items up to this number are sent to every task; more are joined by a shuffle.
MOST_SENT = 500_000


#: Chinese and Japanese characters, which no spaces part into words.
_UNSPACED = r"[\u3040-\u30FF\u3400-\u9FFF]"
_BETWEEN = r"[^\p{L}\p{N}]+"


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in Chinese and Japanese, each character."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    # looking around every character is slow, so only texts that need it are cut that way
    parts = F.when(lower.rlike(_UNSPACED), F.split(lower, rf"{_BETWEEN}|(?<={_UNSPACED})|(?={_UNSPACED})")).otherwise(F.split(lower, _BETWEEN))
    return F.filter(parts, lambda w: w != "")


def _shingle_key(words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in range(SHINGLE_WORDS)))


def _shingles(words: Column) -> Column:
    last = F.size(words) - SHINGLE_WORDS
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.concat_ws(" ", F.slice(words, i + 1, SHINGLE_WORDS))))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, n_words): the best match of each item in each document that holds it.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; either may hold
    nulls, and rows with a null text match nothing. Items of fewer than five words are
    too short to tell and take no part. Case, punctuation and white space do not count.
    start_word counts the document's words from 0. Rows repeated in the input count once.
    """
    items = written(
        benchmark.select("item_id", normal_words(F.col("text")).alias("item")).where(F.size("item") >= SHINGLE_WORDS).distinct()
        .withColumn("item_no", F.monotonically_increasing_id()), "items")
    starts = F.explode(F.sequence(F.lit(0), F.size("item") - SHINGLE_WORDS)).alias("item_at")
    seeds = (
        items.select(F.size("item").alias("n"), "item", starts)
        .select(_shingle_key(F.col("item"), F.col("item_at")).alias("key"), "item_at", "n").distinct()
    )
    seeds = written(seeds, "seeds")
    if seeds.count() <= MOST_SENT:
        seeds = F.broadcast(seeds)
    texts = docs.select(F.col("doc_id").alias("doc"), normal_words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    shared = (
        texts.select("doc", "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at"))
        .select("doc", "words", "at", _shingle_key(F.col("words"), F.col("at")).alias("key"))
        .join(seeds, "key")
        .withColumn("start", F.greatest(F.lit(0), F.col("at") - F.col("item_at")))
        .select("doc", "start", "n", F.slice("words", F.col("start") + 1, F.col("n")).alias("window"))
    )
    windows = written(shared.distinct().withColumn("window_no", F.monotonically_increasing_id()), "windows")

    left = with_simhash(windows, ["window_no", "n"], "window").withColumn("key", F.explode(block_keys(F.col("bits"), RADIUS)))
    right = with_simhash(items.withColumn("n", F.size("item")), ["item_no", "n"], "item").select(
        "item_no", "n", F.col("bits").alias("item_bits"), F.explode(block_keys(F.col("bits"), RADIUS)).alias("key"))
    candidates = left.join(right, ["n", "key"]).where(near_bits(F.col("bits"), F.col("item_bits"), RADIUS)).select("window_no", "item_no").distinct()
    found = (
        candidates.join(windows, "window_no").join(items, "item_no")
        .withColumn("a", _shingles(F.col("window"))).withColumn("b", _shingles(F.col("item")))
        .withColumn("similarity", _weight(F.array_intersect("a", "b")) / _weight(F.array_union("a", "b")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n")).alias("best")
    return found.groupBy("doc", "item_id").agg(best).select(
        F.col("doc").alias("doc_id"), "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"), F.col("best.n").alias("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null id are kept."""
    return without_ids(docs, contaminated(docs, benchmark, similarity).select("doc_id").distinct())
