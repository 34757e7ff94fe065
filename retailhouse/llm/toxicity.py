"""Toxicity of documents whose insults may be disguised.

Writers hide words behind look-alike characters (``1d10t``), spacing (``i d i o t``)
and repetition (``idiiiot``). Such tokens are read as the output of a noisy channel:
a Viterbi search over the letters that each character may stand for finds the most
likely original under a character trigram model, which is counted over all given
documents. Features of the restored words then go to a classifier that is learned
from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.ordinal import fit, sigmoid
from retailhouse.llm.scratch import without_ids
from retailhouse.llm.words import slices, text_bytes

FEATURES = 1 << 18
#: What a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou",
}
#: Costs, in nats, of reading a look-alike, of leaving out a separator and of leaving out a repeated letter.
SWAP, SEPARATOR, REPEAT = 1.0, 0.5, 0.7

#: A feature counts if its documents hold so many standard deviations more or fewer toxic ones than chance gives.
DEVIATIONS = 3

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[97:123] = np.arange(1, 27)
_SPACED = re.compile(r"(?<!\S)[^\W_](?: [^\W_]){3,}(?!\S)")
_ODD = re.compile(r"(.)\1\1|[a-z][^\w\s]+[a-z]|[a-z].*[0-9@$!|+(*#]|[0-9@$!|+(*#].*[a-z]")
_EDGE = "\"'.,;:?!()[]{}<>-_%&~`^=/\\"
_CACHED_WORDS = 300_000


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27**3, np.int64)
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            s = _SYMBOLS[text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))[0]]
            if len(s) > 2:
                counts += np.bincount(s[:-2] * 729 + s[1:-1] * 27 + s[2:], minlength=27**3)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["gram", "n"])


def letter_costs(docs: DataFrame) -> np.ndarray:
    """costs[a, b, c]: nats of letter c after a and b, from every document; 0 stands for all that is no letter a-z."""
    rows = docs.select("text").mapInArrow(_trigrams, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(27**3)
    for r in rows:
        counts[r.gram] = r.n
    counts = counts.reshape(27, 27, 27)
    single = counts.sum(axis=(0, 1)) + 1
    double = counts.sum(axis=0) + 5 * single / single.sum()
    triple = counts + 5 * (double / double.sum(axis=1, keepdims=True))[None]
    return -np.log(triple / triple.sum(axis=2, keepdims=True))


def restore(token: str, costs: np.ndarray) -> str:
    """The most likely original of a lower-case ``token``; letters beyond a-z stay as they are."""
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for char in token:
        own = ord(char) - 96 if "a" <= char <= "z" else 0
        reads = [(own, char, 0.0)] if own or char.isalpha() else [(ord(x) - 96, x, SWAP + math.log(len(LOOKALIKES[char]))) for x in LOOKALIKES.get(char, "")]
        further: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in paths.items():
            options = [(b, symbol, cost + extra + costs[a, b, symbol], text + letter) for symbol, letter, extra in reads]
            if not char.isalnum():
                options.append((a, b, cost + SEPARATOR, text))
            elif text and text[-1] == char:
                options.append((a, b, cost + REPEAT, text))
            elif not reads:
                options.append((b, 0, cost + costs[a, b, 0], text + char))
            for *state, total, out in options:
                if total < further.get(key := (state[0], state[1]), (math.inf,))[0]:
                    further[key] = (total, out)
        paths = further
    return min((cost + costs[a, b, 0], text) for (a, b), (cost, text) in paths.items())[1]


def restored_words(text: str, costs: np.ndarray) -> set[str]:
    """The distinct tokens of a text, with words of spaced letters put together."""
    text = text.lower()
    return {*text.split(), *(restore(m[0], costs) for m in _SPACED.finditer(text))}


def word_features(token: str, costs: np.ndarray) -> list[int]:
    """Hashed features of a token's original: the word and its beginnings."""
    word = token.strip(_EDGE)
    if not word:
        return []
    if not word.isalpha() or _ODD.search(word):
        word = restore(word, costs) if _ODD.search(word) else word
    raw = word.encode("utf-8", "replace")
    return [zlib.crc32(raw) % FEATURES, *{zlib.crc32(raw[:n], n) % FEATURES for n in (4, 5, 6) if len(raw) >= n}]


def fit_toxicity(docs: DataFrame, labels: DataFrame, costs: np.ndarray, most_rows: int = 4000) -> tuple[np.ndarray, float]:
    """(weights, bias) learned from ``labels`` (doc_id, toxic), with ``most_rows`` at most of either label.

    The rows are chosen by a hash of their id, and the bias is set to the share of
    toxic documents among all labels. Null ids and labels take no part. Without
    both labels, the weights are 0 and every document gets the share of toxic labels.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = lambda label: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = pick(0).unionAll(pick(1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({f for w in restored_words(text or "", costs) for f in word_features(w, costs)}) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "feature"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text").mapInArrow(features, "toxic int, feature array<int>").toArrow()
    toxic = rows.column(0).to_numpy()
    weights, bias = np.zeros(FEATURES), math.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
    if len(np.unique(toxic)) < 2:
        return weights, bias
    sizes = pc.list_value_length(rows.column(1)).to_numpy()
    feature = pc.list_flatten(rows.column(1)).to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    among = np.bincount(feature, minlength=FEATURES)
    share = toxic.mean()
    excess = np.bincount(feature, toxic[row], FEATURES) - among * share
    telling = (np.abs(excess) > DEVIATIONS * np.sqrt(among * share * (1 - share) + 0.5))[feature]
    model = fit(row[telling], feature[telling], np.ones(telling.sum()), toxic, FEATURES, penalty=1e-4)
    return model.weights, float(bias - math.log(toxic.sum() / (len(toxic) - toxic.sum())) - model.thresholds[0])


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) with one row for each row of ``docs``.

    score is the probability that a reader would label the document toxic; predicted
    is 1 from ``threshold`` on. Only text is scored: whole, at any length. A null or
    empty text gets the score of a text without telling words.
    """
    costs = letter_costs(docs)
    weights, bias = fit_toxicity(docs, labels, costs)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                total = bias
                for word in restored_words(text.as_py() or "", costs):
                    if (weight := known.get(word)) is None:
                        if len(known) >= _CACHED_WORDS:
                            known.clear()
                        weight = known[word] = float(weights[word_features(word, costs)].sum())
                    total += weight
                scores.append(total)
            score = sigmoid(np.array(scores, float))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents predicted toxic; rows with a null id are kept."""
    toxic = toxicity_scores(docs, labels, threshold).where("predicted = 1").select("doc_id").distinct()
    return without_ids(docs, toxic)
