"""Scoring documents by a recurrent language model learned from the same corpus.

Words are counted over all training documents. The most frequent ones are tokens of the gated model;
all others are told apart by the class of their last two bytes, which the model predicts, and by their
count within it. So every text gets a proper probability, unseen words included.

The model is trained in rounds over all training documents: each task trains a copy on its own documents,
and the copies are averaged, weighted by tokens. Only words with a fixed share of all tokens are broadcast;
the counts of rarer words reach the documents by a join, in which no word can be frequent.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewprep.llm.gated_model import GatedModel, Shape, initial
from reviewprep.session import shuffle_partitions, write_temp_table

PIECE_BYTES = 8 << 20


@dataclass(frozen=True)
class Plan:
    """A word is frequent if it makes up at least 1 / ``frequent`` of all tokens, so there are at most
    ``frequent`` of them. ``rounds`` average the copies; the learning rate falls from round to round."""

    shape: Shape = field(default_factory=Shape)
    frequent: int = 1_000_000
    rounds: int = 3
    rate: float = 0.005


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about ``PIECE_BYTES`` of text; a longer text makes a run of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        run = np.cumsum(size) // PIECE_BYTES
        cuts = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """The words of some texts: ``distinct`` ones, and for each word in turn its place there and its text."""

    distinct: pa.Array
    at: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Words between ASCII whitespace, with A-Z in lower case."""
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words, text = lists.flatten().cast(pa.binary()), pc.list_parent_indices(lists)
        full = pc.greater(pc.binary_length(words), 0)
        if not pc.all(full).as_py():
            words, text = words.filter(full), text.filter(full)
        coded = words.dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy(), text.to_numpy())


def last_two_bytes(words: pa.Array) -> np.ndarray:
    """The last two bytes of each word as a number; words of one byte come after all others."""
    ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    last, before = data[ends[1:] - 1].astype(np.int64), data[ends[1:] - 2].astype(np.int64)
    return np.where(np.diff(ends) > 1, before << 8, 1 << 16) + last


def classes_by_ending(classes: int) -> np.ndarray:
    """The class of rare words for each value of ``last_two_bytes``."""
    endings = [n.to_bytes(2, "big") for n in range(1 << 16)] + [bytes([n]) for n in range(256)]
    return np.array([zlib.crc32(e) % classes for e in endings], dtype=np.uint16)


@dataclass
class Vocabulary:
    """What a task needs to encode texts. ``words`` are the frequent ones; the arrays beside it hold, for each,
    its model token and the log10 of its training count plus one; ``rare_log`` has for each class of rare words
    the log10 of its training count plus one for each of its words and one for all unseen ones."""

    shape: Shape
    words: pa.Array
    token: np.ndarray
    log_count: np.ndarray
    by_ending: np.ndarray
    rare_log: np.ndarray
    end_log_count: float

    def rare_tokens(self, words: pa.Array) -> np.ndarray:
        return self.shape.words + self.by_ending[last_two_bytes(words)]

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """For each text: its tokens, their number, how many are known, their sum of log counts, the log10
        probability of its rare words within their classes, and the words whose count is still to be added to
        both sums."""
        found, n = Words.of(texts), len(texts)
        place = pc.fill_null(pc.index_in(found.distinct, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        near = place >= 0
        token = self.rare_tokens(found.distinct).astype(np.uint16)
        token[near] = self.token[place[near]]
        log = np.zeros(len(place))
        log[near] = self.log_count[place[near]]
        rare = token >= self.shape.words
        in_class = np.zeros(len(place))
        in_class[rare] = log[rare] - self.rare_log[token[rare] - self.shape.words]

        def total(of_word: np.ndarray) -> np.ndarray:
            return np.bincount(found.text, weights=of_word[found.at], minlength=n).astype(np.float64)

        sizes = np.bincount(found.text, minlength=n) + 1  # the last token of a text is the end symbol
        tokens = np.zeros(int(sizes.sum()), dtype=np.uint16)
        tokens[np.arange(len(found.at)) + found.text] = token[found.at]
        late = ~near[found.at]
        late_ends = np.cumsum(np.bincount(found.text[late], minlength=n))
        return {
            "tokens": pa.Array.from_buffers(pa.binary(), n, [None, _offsets(2 * np.cumsum(sizes)), pa.py_buffer(tokens)]),
            "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": pa.array(total(log > 0).astype(np.int64) + (self.end_log_count > 0), pa.int64()),
            "logs": pa.array(total(log) + self.end_log_count), "in_class": pa.array(total(in_class)),
            "rare": pa.ListArray.from_arrays(pa.array(np.append(0, late_ends), pa.int32()),
                                             found.distinct.take(pa.array(found.at[late])))}


def _offsets(ends: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.append(0, ends).astype(np.int32))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n, other): how often each word occurs in rows with and without ``learn``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = Words.of(batch["text"])
            learn = batch["learn"].to_numpy(zero_copy_only=False)[found.text]
            n, other = (np.bincount(found.at[rows], minlength=len(found.distinct)) for rows in (learn, ~learn))
            yield pa.RecordBatch.from_pydict({"word": found.distinct, "n": n, "other": other})

    counts = docs.select("text", "learn").mapInArrow(count, "word binary, n long, other long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("other").alias("other"))


def build_vocabulary(counts: DataFrame, learned: int, plan: Plan) -> tuple[Vocabulary, np.ndarray, int, int, int]:
    """(vocabulary, training count of each model token, training tokens, distinct ones, least frequent count)."""
    total = counts.agg(F.sum("n").alias("n"), F.sum("other").alias("other"),
                       F.count(F.when(F.col("n") > 0, 1)).alias("distinct")).first()
    tokens, distinct = (total["n"] or 0) + learned, total["distinct"] + (learned > 0)
    least = max(2, -(-(tokens + (total["other"] or 0)) // plan.frequent))
    top = counts.filter(F.col("n") + F.col("other") >= least).select("word", "n").toArrow()
    top = top.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    shape, n = plan.shape, top["n"].to_numpy()
    words = pa.concat_arrays(top["word"].chunks) if len(top) else pa.array([], pa.binary())
    heads = int(min(shape.words - 1, np.count_nonzero(n)))
    vocab = Vocabulary(shape, words.cast(pa.binary()), np.zeros(len(words), dtype=np.uint16), np.log10(n + 1),
                       classes_by_ending(shape.rare), np.zeros(shape.rare), float(np.log10(learned + 1)))
    rare = vocab.rare_tokens(vocab.words)
    vocab.token[:] = rare
    vocab.token[:heads] = np.arange(1, heads + 1)
    kind = (F.crc32(F.substring("word", -2, 2)) % shape.rare).cast("int")
    by_class = counts.filter("n > 0").groupBy(kind.alias("k")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
    size, seen = np.zeros(shape.rare), np.zeros(shape.rare)
    for r in by_class.collect():
        size[r["k"]], seen[r["k"]] = r["n"], r["v"]
    size -= np.bincount(rare[:heads] - shape.words, weights=n[:heads], minlength=shape.rare)
    seen -= np.bincount(rare[:heads] - shape.words, minlength=shape.rare)
    vocab.rare_log[:] = np.log10(size + seen + 1)
    return vocab, np.concatenate([[learned], n[:heads], np.zeros(shape.words - 1 - heads), size]), tokens, distinct, least


def sum_vectors(vectors: DataFrame) -> np.ndarray | None:
    """The sum of the double vectors in the one binary column of ``vectors``; null without rows.

    They are added in two steps on the executors, so the driver gets one vector however many there are.
    """
    name = vectors.columns[0]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for v in batch.column(0):
                v = np.frombuffer(v.as_buffer())
                total = v.copy() if total is None else np.add(total, v, out=total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({name: pa.array([total.tobytes()], pa.binary())})

    for parts in (math.isqrt(shuffle_partitions(vectors.sparkSession)) or 1, 1):
        vectors = vectors.repartition(parts).mapInArrow(add, vectors.schema)
    found = vectors.first()
    return np.frombuffer(found[0]) if found else None


def train(encoded: DataFrame, counts: np.ndarray, plan: Plan) -> np.ndarray:
    """Average of the copies trained on ``encoded`` (tokens, round), after the last round."""
    flat = initial(plan.shape, counts)
    for number in range(plan.rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(flat)
        rate = plan.rate / (1 + number)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model, seen = GatedModel(plan.shape, shared.value), 0
            for batch in batches:
                docs = [np.frombuffer(t, dtype=np.uint16) for t in batch["tokens"]]
                model.train(docs, rate)
                seen += sum(map(len, docs))
            if seen:
                yield pd.DataFrame({"weighted": [np.append(model.flat.astype(np.float64) * seen, seen).tobytes()]})

        copies = encoded.filter(F.col("round") == number).select("tokens").mapInPandas(learn, "weighted binary")
        total = sum_vectors(copies)
        if total is not None:
            flat = (total[:-1] / total[-1]).astype(np.float32)
    return flat


def score_documents(docs: DataFrame, learn: Column, plan: Plan = Plan()) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score for each row of ``docs``.

    ``learn`` says which rows the counts and the model are learned from (null: not). ``base_score`` is the
    log10 probability by smoothed word counts alone, ``score`` that by the model. Each text ends with one end
    symbol, so a null or empty text has one token. Without rows to learn from, the counts are zero and the
    model is even. ``docs`` needs doc_id and text; other columns are neither read nor kept.
    """
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    learned = rows.filter("learn").count()
    counts = write_temp_table(count_words(rows), "word-counts")
    vocab, token_counts, n_train, distinct, least = build_vocabulary(counts, learned, plan)
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    turn = F.when(F.col("learn"), F.pmod(F.xxhash64("doc_id"), F.lit(plan.rounds))).alias("round")
    texts = rows.select("doc_id", turn, "text")
    found = "tokens binary, n_tokens long, n_known long, logs double, in_class double, rare array<binary>"
    schema = StructType(texts.schema.fields[:2] + StructType.fromDDL(found).fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            kept = {name: batch[name] for name in ("doc_id", "round")}
            yield pa.RecordBatch.from_pydict(kept | shared.value.encode(batch["text"]))

    encoded = write_temp_table(texts.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id()),
                               "encoded-texts")
    flat = docs.sparkSession.sparkContext.broadcast(train(encoded, token_counts, plan))

    @F.pandas_udf("double")
    def by_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = GatedModel(plan.shape, flat.value)
        for tokens in batches:
            yield pd.Series(model.scores([np.frombuffer(t, dtype=np.uint16) for t in tokens]) / np.log(10))

    scored = encoded.select("row", "doc_id", "n_tokens", "n_known", "logs", "in_class", by_model("tokens").alias("lm"))
    seldom = counts.filter((F.col("n") > 0) & (F.col("n") + F.col("other") < least)).select("word", "n")
    late = (encoded.select(F.col("row").alias("of"), F.explode("rare").alias("word")).join(seldom, "word")
            .groupBy("of").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    base = F.col("logs") + more - F.col("n_tokens") * float(np.log10(n_train + distinct + 1))
    return scored.join(late, scored["row"] == late["of"], "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("lm") + F.col("in_class") + more).alias("score"))
