"""A hashed maximum-entropy language model that scores every text.

A word's probability is P(class | words before) x P(word | class).

* The most frequent words are a class each; the others share classes by their
  last two letters.  The class is predicted by a softmax over hashed features:
  the word before, the two words before, and the words two and three places
  back.  Its weights are learned by gradient steps within each partition, whose
  results are averaged, and sent out again.
* Within a class nothing but the word itself counts, so the maximum-entropy
  solution is its relative frequency.  A discount leaves room for unseen words.

Counts are of the whole corpus.  Only the model itself and the counts of
frequent words, whose number has a bound, go to every task; rarer words meet their counts
in a join, one row per word and batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import stored, whole_text

CLASSES = 64
OWN_CLASS = 32  # frequent words with a class of their own
BUCKETS = 2048  # of word hashes, for each kind of feature
FEATURES = 4
#: Every task has the counts of words that are more than one token in so many, of at most so many bytes.
FREQUENT, FREQUENT_BYTES = 1 << 20, 64
#: Bytes of text that a task turns into features at once.
PART_BYTES = 8 << 20
#: Tokens of one gradient step, and of one block in scoring.
BLOCK = 8192
RATE = 0.1


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about ``PART_BYTES`` of text, at least one row each."""
    for b in batches:
        part = np.cumsum(pc.binary_length(b.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)) // PART_BYTES
        first = np.flatnonzero(np.diff(part, prepend=-1))
        for a, z in zip(first, [*first[1:], len(part)]):
            yield b.slice(a, z - a)


def tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word numbers of all texts in a row, the words, and where each text starts.

    A-Z are lowered.  Words are split at ASCII white space; each text ends with
    the empty word.
    """
    low = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    closed = pc.if_else(pc.equal(low, ""), "", pc.binary_join_element_wise(low, "", " "))
    split = pc.ascii_split_whitespace(closed)
    starts = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))).astype(np.int64)
    words = split.flatten().dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False), words.dictionary, starts


def word_features(code: np.ndarray, words: pa.Array, starts: np.ndarray) -> np.ndarray:
    """The rows of the weight table that speak for each token, one column per kind of feature."""
    bucket = (pd.util.hash_array(words.to_numpy(zero_copy_only=False)) % BUCKETS).astype(np.int64)[code]
    back = np.zeros((3, len(code)), np.int64)  # what lies before a text is bucket 0
    place = np.arange(len(code)) - np.repeat(starts[:-1], np.diff(starts))
    for i in range(3):
        back[i, i + 1 :] = bucket[: max(0, len(code) - i - 1)]
        back[i, place <= i] = 0
    pair = (back[0] * 31 + back[1] * 1009 + 7) % BUCKETS
    return np.stack((back[0], pair, back[1], back[2]), 1) + np.arange(FEATURES) * BUCKETS


@dataclass
class Model:
    own: pa.Array  # words with a class of their own
    endings: pa.Array
    class_tokens: np.ndarray
    class_words: np.ndarray
    discount: float
    weights: np.ndarray  # the last row speaks for every token

    def classes(self, words: pa.Array) -> np.ndarray:
        own = pc.index_in(words, self.own)
        ending = pc.add(pc.index_in(pc.utf8_slice_codeunits(words, -2), self.endings), OWN_CLASS)
        return pc.fill_null(pc.coalesce(own, ending), CLASSES - 1).to_numpy(zero_copy_only=False)

    def seen(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 P(word | class) of words with such counts; a count of 0 is any unseen word of the class."""
        room = self.discount * self.class_words[classes] + 1
        return np.log10(np.where(counts > 0, counts - self.discount, room) / (self.class_tokens[classes] + 1))


def softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    z = weights[-1] + weights[rows[:, 0]]
    for i in range(1, FEATURES):
        z += weights[rows[:, i]]
    z -= z.max(1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(1, keepdims=True)
    return z


def learn(weights: np.ndarray, power: np.ndarray, rows: np.ndarray, target: np.ndarray) -> None:
    """One gradient step; ``power`` holds the squared gradients so far, which slow each weight down."""
    gap = softmax(weights, rows)
    gap[np.arange(len(target)), target] -= 1
    for i in range(FEATURES):
        order = np.argsort(rows[:, i].astype(np.uint16), kind="stable")
        at = rows[order, i]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        touched, slope = at[first], np.add.reduceat(gap[order], first, axis=0)
        power[touched] += slope * slope
        weights[touched] -= RATE * slope / np.sqrt(power[touched] + 1)
    slope = gap.sum(0)
    power[-1] += slope * slope
    weights[-1] -= RATE * slope / np.sqrt(power[-1] + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``: ``word``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            code, words, _ = tokens(b.column("text"))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(code, minlength=len(words)))], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train_round(texts: DataFrame, model: Model) -> np.ndarray:
    """Weights after every partition has learned from its texts, averaged by how often each feature occurred."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = sent.value
        weights, power = m.weights.copy(), np.zeros_like(m.weights)
        times = np.zeros(len(weights), np.int64)
        for b in in_parts(batches):
            code, words, starts = tokens(b.column("text"))
            rows, target = word_features(code, words, starts), m.classes(words)[code]
            times[:-1] += np.bincount(rows.ravel(), minlength=len(times) - 1)
            times[-1] += len(code)
            mixed = np.random.default_rng(len(code)).permutation(len(code))
            for a in range(0, len(code), BLOCK):
                part = mixed[a : a + BLOCK]
                learn(weights, power, rows[part], target[part])
        row = np.flatnonzero(times)
        moved = (weights - m.weights)[row] * times[row, None].astype("f4")
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(times[row]), pa.FixedSizeListArray.from_arrays(moved.ravel(), CLASSES).cast(pa.list_(pa.float32()))], ["row", "times", "moved"])

    parts = texts.select("text").mapInArrow(run, "row int, times long, moved array<float>")
    mean = [(F.sum(F.col("moved")[i]) / F.sum("times")).alias(f"w{i}") for i in range(CLASSES)]
    moves = parts.groupBy("row").agg(*mean).toPandas()
    weights = model.weights.copy()
    weights[moves["row"].to_numpy()] += moves.drop(columns="row").to_numpy("f4")
    sent.destroy()
    return weights


def fit(texts: DataFrame, counts: DataFrame, rounds: int = 2) -> Model:
    """Learn the model from the column ``text`` and its stored word counts; each round takes another share of the texts."""
    by_count = [F.desc("n"), F.asc("word")]
    own = [r.word for r in counts.where(F.octet_length("word") <= FREQUENT_BYTES).orderBy(*by_count).limit(OWN_CLASS).collect()]
    ending = F.right("word", F.lit(2)).alias("ending")
    common = counts.where(~F.col("word").isin(own)).groupBy(ending).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(CLASSES - OWN_CLASS - 1)
    endings = [r.ending for r in common.collect()]
    number = F.coalesce(F.array_position(F.lit(own).cast("array<string>"), F.col("word")), F.lit(0))
    other = F.coalesce(F.array_position(F.lit(endings).cast("array<string>"), ending), F.lit(0))
    group = F.when(number > 0, number - 1).when(other > 0, other + OWN_CLASS - 1).otherwise(CLASSES - 1).alias("class")
    totals = counts.groupBy(group).agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).collect()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    once = twice = 0
    for c, n, words, n1, n2 in totals:
        class_tokens[c], class_words[c] = n, words
        once, twice = once + n1, twice + n2
    weights = np.zeros((FEATURES * BUCKETS + 1, CLASSES), "f4")
    weights[-1] = np.log((class_tokens + 0.5) / (class_tokens.sum() + 0.5 * CLASSES))
    model = Model(pa.array(own, pa.string()), pa.array(endings, pa.string()), class_tokens, class_words, (once + 0.5) / (once + 2 * twice + 1), weights)
    share = F.pmod(F.xxhash64(F.octet_length("text"), F.left("text", F.lit(200))), F.lit(rounds))
    for r in range(rounds):
        model.weights = train_round(texts.where(share == r), model)
    return model


def score(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Score every row's whole ``text``; see ``score_texts`` for the columns."""
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    n_tokens, n_words = totals[0] or 0, totals[1]
    frequent = counts.where((F.octet_length("word") <= FREQUENT_BYTES) & (F.col("n") * FREQUENT > n_tokens)).toPandas()
    context = docs.sparkSession.sparkContext.broadcast((model, pa.array(frequent["word"], pa.string()), frequent["n"].to_numpy(np.int64)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    outputs = f"doc_id {kind}, held_out boolean, row long, n_tokens long, n_known long, base double, score double, word string, class int, rows array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, known, known_counts = context.value
        for b in in_parts(batches):
            code, words, starts = tokens(b.column("text"))
            size, classes = np.diff(starts), m.classes(words)
            at = pc.fill_null(pc.index_in(words, known), -1).to_numpy(zero_copy_only=False)
            common = at >= 0
            count = np.where(common, known_counts[at] if len(known_counts) else 0, 1)
            base = np.where(common, np.log10(count + 1), 0)
            # a rare word's own part comes with its count; its class's total is known here
            inner = np.where(common, m.seen(count, classes), -np.log10(m.class_tokens[classes] + 1))
            rows, value = word_features(code, words, starts), inner[code]
            for a in range(0, len(code), BLOCK):
                part = slice(a, a + BLOCK)
                p = softmax(m.weights, rows[part])
                value[part] += np.log10(np.maximum(p[np.arange(len(p)), classes[code[part]]], 1e-30))
            sums = [np.add.reduceat(x, starts[:-1]) for x in (common[code].astype(np.int64), base[code], value)] if len(size) else [[], [], []]
            row = b.column("row").to_numpy(zero_copy_only=False)
            none = lambda n, kind: pa.nulls(n, kind)
            n = len(size)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("held_out"), pa.array(row), pa.array(size), pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.float64()), pa.array(sums[2], pa.float64()),
                                              none(n, pa.string()), none(n, pa.int32()), none(n, pa.list_(pa.int64()))], names)
            rare = np.flatnonzero(~common[code])
            rare = rare[np.argsort(code[rare], kind="stable")]
            first = np.flatnonzero(np.diff(code[rare], prepend=-1))
            word, ends = code[rare[first]], np.append(first, len(rare)).astype(np.int32)
            found = np.repeat(row, size)[rare]
            n = len(word)
            yield pa.RecordBatch.from_arrays([none(n, b.column("doc_id").type), none(n, pa.bool_()), none(n, pa.int64()), none(n, pa.int64()), none(n, pa.int64()), none(n, pa.float64()), none(n, pa.float64()),
                                              words.take(pa.array(word)), pa.array(classes[word], pa.int32()), pa.ListArray.from_arrays(ends, found)], names)

    names = [c.split()[0] for c in outputs.split(", ")]
    parts = stored(docs.select("doc_id", "held_out", "row", "text").mapInArrow(run, outputs))
    room = F.element_at(F.lit((model.discount * model.class_words + 1).tolist()).cast("array<double>"), F.col("class") + 1)
    rare = parts.where("word IS NOT NULL").select("word", "class", "rows").join(counts, "word", "left")
    rare = rare.select(F.explode("rows").alias("row"), F.col("n").isNotNull().cast("long").alias("n_known"), F.coalesce(F.log10(F.col("n") + 1), F.lit(0.0)).alias("base"),
                       F.log10(F.coalesce(F.col("n") - model.discount, room)).alias("score"))
    whole = parts.where("word IS NULL").select("doc_id", "held_out", "row", "n_known", "base", "score", "n_tokens")
    sums = whole.unionByName(rare, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")]
    )
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(n_tokens + n_words + 1)))).alias("base_score"), "score")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that aren't ``held_out`` and score all of them.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (log10 probability by counts plus one alone) and ``score`` (by the model).  Null
    texts are empty and have an end only; rows with equal ids are scored each;
    without training texts every word is unseen.  Other columns are not read.
    Needs a checkpoint folder.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text().alias("text"), F.monotonically_increasing_id().alias("row"))
    texts = rows.where(~F.col("held_out")).select("text")
    counts = stored(count_words(texts))
    return score(rows, counts, fit(texts, counts))
