"""Token ids of a corpus in files, compressed by Re-Pair grammars.

Documents are tokenised in the order of their ids and written in shards. In each shard frequent pairs of neighbouring
ids are replaced by new symbols, again and again, until no pair is frequent. A shard stores the remaining symbols, the
pair behind each new symbol and the number of ids it stands for; by these lengths any range of ids can be decoded
without the rest of the shard. A file is a Parquet table with one row a shard.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewprep.llm.tables import small_side
from reviewprep.session import shuffle_partitions

END_OF_DOCUMENT = 0
SHARD_TOKENS = 1 << 18
FREQUENT = 16
LEAST_GAIN = 0.005
CACHED_WORDS = 400_000
CHARS_TOGETHER = 2_000_000
SHARD_COLUMNS = ("part long, shard long, doc_ids array<{kind}>, n_tokens array<long>, symbols long, sequence binary, "
                 "pairs binary, lengths binary")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordHashes:
    """64-bit hashes of any stretches of a byte string: differences of running sums of bytes times powers."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def _powers(self, base: int, n: int) -> np.ndarray:
        powers = np.full(n, base, dtype=np.uint64)
        powers[:1] = 1
        return np.cumprod(powers)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) > len(self.up):
            self.up = self._powers(self.BASE, len(data))
            self.down = self._powers(pow(self.BASE, -1, 1 << 64), len(data))
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=total[1:])
        return (total[ends] - total[starts]) * self.down[starts]


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each different word once.

    Such a tokenizer never merges across the start of white space, so a text is cut there and the ids of its words,
    each with the blanks before it, are looked up. Words of one call are told apart by 64-bit hashes. Texts
    with other white space than blanks and line feeds are encoded whole, as the tokenizer may cut differently there.
    """

    OTHER_SPACE = re.compile(r"[^\S \n]").search

    def __init__(self, file: bytes):
        self.tokenizer = Tokenizer.from_buffer(file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.symbols = max(vocabulary.values()) + 1
        self.bytes_of = np.zeros(self.symbols, dtype=np.int64)
        self.bytes_of[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.hashes = WordHashes()
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.first, self.length, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep the half of the words that most calls used."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:len(self.uses) // 2])
        words = list(self.numbers)
        self.numbers = defaultdict(count(len(keep)).__next__, {words[k]: i for i, k in enumerate(keep.tolist())})
        self.ids = self.ids[ranges(self.first[keep], self.length[keep])]
        self.length, self.uses = self.length[keep], self.uses[keep]
        self.first = np.cumsum(self.length) - self.length

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the words met since the last call, most of them in one go."""
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.first)))[::-1]
        joined = np.array([w[0] in b" \n" and w[-1] not in b" \n" for w in new], dtype=bool)
        lengths = np.zeros(len(new), dtype=np.int64)
        together = [w for w, j in zip(new, joined) if j]
        ids = np.array(self._encode([b"".join(together).decode()])[0], dtype=np.uint32)
        ends = np.cumsum([len(w) for w in together], dtype=np.int64)
        lengths[joined] = np.diff(np.searchsorted(np.cumsum(self.bytes_of[ids]), ends, side="right"), prepend=0)
        alone = self._encode([w.decode() for w, j in zip(new, joined) if not j])
        lengths[~joined] = [len(x) for x in alone]
        first = np.zeros(len(new), dtype=np.int64)
        first[joined] = np.cumsum(lengths[joined]) - lengths[joined]
        first[~joined] = len(ids) + np.cumsum(lengths[~joined]) - lengths[~joined]
        self.first = np.concatenate([self.first, first + len(self.ids)])
        self.length = np.concatenate([self.length, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in alone for i in x], dtype=np.uint32)])

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        whole = {i: t for i, t in enumerate(texts) if self.OTHER_SPACE(t)}
        rows = [b"" if i in whole else t.encode() for i, t in enumerate(texts)]
        text, ends = b"".join(rows), np.cumsum([len(r) for r in rows], dtype=np.int64)
        data = np.frombuffer(text, dtype=np.uint8)
        blank = (data == 32) | (data == 10)
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        starts = np.concatenate([[0], ends])
        begins[starts[starts < len(data)]] = True
        a = np.flatnonzero(begins)
        z = np.append(a[1:], len(data))[:len(a)]
        _, sample, same = np.unique(self.hashes(data, a, z), return_index=True, return_inverse=True)
        words = [text[i:j] for i, j in zip(a[sample].tolist(), z[sample].tolist())]
        number = np.array(list(map(self.numbers.__getitem__, words)), dtype=np.int64)
        if len(self.numbers) > len(self.first):
            self._learn()
        self.uses[number] += 1
        number = number[same]
        length = self.length[number]
        ids = self.ids[ranges(self.first[number], length)]
        cuts = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(a, ends)]
        out = np.split(ids, cuts[:-1]) if len(texts) else []
        for i, encoded in zip(whole, self._encode(list(whole.values()))):
            out[i] = np.array(encoded, dtype=np.uint32)
        return out


def of_size(batch: pa.RecordBatch, chars: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``chars`` characters each, or one longer text."""
    part = np.cumsum(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // chars
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, z - a) for a, z in zip(cuts, cuts[1:]) if a < z)


@lru_cache(maxsize=1)
def shared_encoder(file: bytes) -> WordwiseEncoder:
    """One encoder for all tasks of a worker, so that the words it has learned serve the next task."""
    return WordwiseEncoder(file)


def compress(ids: np.ndarray, symbols: int, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, pairs): ``pairs[k]`` stands behind symbol ``symbols + k``.

    A round replaces all pairs that occur ``frequent`` times or more; where two of them overlap, the more frequent
    one goes first and the other waits for the next round. The last round is the one that shortens the
    sequence by less than ``LEAST_GAIN`` of its length.
    """
    s, pairs, known = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], symbols
    while len(s) > 1:
        # Buckets count at least as much as the pairs in them, so no frequent pair is missed here.
        bucket = (s[:-1] * 40503 + s[1:]) & (1 << 18) - 1
        at = np.flatnonzero((np.bincount(bucket) >= frequent)[bucket])
        code = s[at] << 32 | s[at + 1]
        order = np.argsort(code)
        fresh = np.flatnonzero(np.diff(code[order], prepend=-1))
        n = np.diff(fresh, append=len(code))
        place = np.empty(len(n), dtype=np.int64)
        place[np.argsort(-n, kind="stable")] = np.arange(len(n))
        rank = np.empty(len(code), dtype=np.int64)
        rank[order] = np.repeat(np.where(n >= frequent, place, -1), n)
        at, rank = at[rank >= 0], rank[rank >= 0]
        if not len(at):
            break
        gap, i = np.diff(at, prepend=-2) == 1, np.arange(len(at))
        again = gap & (np.diff(rank, prepend=-1) == 0)
        # In a row of one symbol every second pair is free.
        odd = (i - np.maximum.accumulate(np.where(again, 0, i))) & 1 == 1
        worse = gap & ~again & (rank > np.roll(rank, 1))
        next_worse = np.append((gap & ~again & (rank < np.roll(rank, 1)))[1:], False)
        taken = ~odd & ~worse & ~next_worse
        at, rank = at[taken], rank[taken]
        used = np.bincount(rank) >= frequent // 4
        at, rank = at[used[rank]], rank[used[rank]]
        names = np.cumsum(used) - 1 + known
        rows = np.zeros((int(used.sum()), 2), dtype=np.int64)
        rows[names[rank] - known] = np.stack([s[at], s[at + 1]], axis=1)
        pairs.append(rows)
        known += len(rows)
        s[at] = names[rank]
        before = len(s)
        s = np.delete(s, at + 1)
        if before - len(s) < LEAST_GAIN * before:
            break
    return s.astype(np.uint32), np.concatenate(pairs).astype(np.uint32)


def expansion_lengths(pairs: np.ndarray, symbols: int) -> np.ndarray:
    """How many ids each new symbol stands for."""
    out: list[int] = []
    for a, b in pairs.tolist():
        out.append((out[a - symbols] if a >= symbols else 1) + (out[b - symbols] if b >= symbols else 1))
    return np.array(out, dtype=np.uint32)


def decompress(sequence: np.ndarray, pairs: np.ndarray, lengths: np.ndarray, symbols: int, first: int = 0,
               stop: int | None = None) -> np.ndarray:
    """The ids from position ``first`` up to ``stop`` of a shard; symbols outside that range stay folded."""
    size = np.ones(len(sequence), dtype=np.int64)
    new = sequence >= symbols
    size[new] = lengths[sequence[new] - symbols]
    ends = np.cumsum(size)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    a, z = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = first - int(ends[a - 1]) if a else first
    # The ids behind every new symbol, all in one row after the plain symbols, so that one lookup decodes the range.
    folded = np.arange(symbols, symbols + len(pairs), dtype=np.uint32)
    while (new := folded >= symbols).any():
        wide = np.repeat(folded, 1 + new)
        at = np.flatnonzero(new) + np.arange(int(new.sum()))
        wide[at], wide[at + 1] = pairs[folded[new] - symbols].T
        folded = wide
    table = np.concatenate([np.arange(symbols, dtype=np.uint32), folded])
    starts = np.concatenate([np.arange(symbols), symbols + np.cumsum(lengths, dtype=np.int64) - lengths])
    out = table[ranges(starts[sequence[a:z]], size[a:z])]
    return out[skipped:skipped + stop - first]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) into the new folder ``path`` and return the shards read back from there.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the tokenizers library. Every document ends
    with id 0; a null text has no other id. Documents lie in ascending order of their ids, null ids first, repeated
    ids by a hash of the text, and whole documents share a shard of about ``SHARD_TOKENS`` ids. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    with open(tokenizer_file, "rb") as f:
        tokenizer = f.read()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = shared_encoder(tokenizer), TaskContext.get().partitionId(), count()
        keys, rows, held = [], [], 0

        def shard() -> pa.RecordBatch:
            sequence, pairs = compress(np.concatenate(rows), encoder.symbols)
            lengths = expansion_lengths(pairs, encoder.symbols)
            return pa.RecordBatch.from_pydict({
                "part": [part], "shard": [next(number)], "doc_ids": pa.array([keys], pa.list_(key_type)),
                "n_tokens": pa.array([[len(r) for r in rows]], pa.list_(pa.int64())), "symbols": [encoder.symbols],
                "sequence": [sequence.tobytes()], "pairs": [pairs.tobytes()], "lengths": [lengths.tobytes()]})

        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            for some in of_size(batch, CHARS_TOGETHER):
                for key, ids in zip(some["doc_id"].to_pylist(), encoder(some["text"].to_pylist())):
                    keys.append(key)
                    rows.append(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                    held += len(rows[-1])
                    if held >= SHARD_TOKENS:
                        yield shard()
                        keys, rows, held = [], [], 0
        if rows:
            yield shard()

    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]  # so rows of one id can lie in several partitions
    lined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
        shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    lined.mapInArrow(shards, SHARD_COLUMNS.format(kind=kind)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """part, shard and ``first``, the number of ids in all shards before it."""
    sizes = shards.select("part", "shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each task that wrote shards
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("shard")) - F.col("n")
    return sizes.withColumn("inside", inside).join(F.broadcast(before), "part").select(
        "part", "shard", (F.col("before") + F.col("inside")).alias("first"))


def _arrays(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    sequence, pairs, lengths = (np.frombuffer(row[c], dtype=np.uint32) for c in ("sequence", "pairs", "lengths"))
    return sequence, pairs.reshape(-1, 2), lengths, row["symbols"]


def read_documents(shards: DataFrame) -> DataFrame:
    """The ids of every document: doc_id, part, shard, ``inside`` (ids before it in the shard), n_tokens, and ``ids``
    as little-endian unsigned 32-bit integers, the end id included."""
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                shard = row.to_pylist()[0]
                n = np.array(shard["n_tokens"], dtype=np.int64)
                ends = np.cumsum(n)
                ids = decompress(*_arrays(shard)).astype("<u4", copy=False).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].flatten(), "part": [shard["part"]] * len(n), "shard": [shard["shard"]] * len(n),
                    "inside": ends - n, "n_tokens": n,
                    "ids": [ids[4 * a:4 * z] for a, z in zip((ends - n).tolist(), ends.tolist())]})

    return shards.mapInArrow(documents, f"doc_id {kind}, part long, shard long, inside long, n_tokens long, ids binary")


def read_range(shards: DataFrame, first: int, stop: int) -> list[int]:
    """The ids at positions ``first`` to ``stop`` of the whole corpus, decoded from the shards that hold them alone."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, z = max(first - row["first"], 0), min(stop - row["first"], sum(row["n_tokens"]))
                ids = decompress(*_arrays(row), a, z)
                yield pa.RecordBatch.from_pydict({"first": [row["first"]], "ids": pa.array([ids.tolist()], pa.list_(pa.int64()))})

    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    near = shard_starts(shards).filter(F.col("first") < stop)
    held = shards.join(small_side(near), ["part", "shard"]).filter(F.col("first") + total > first)
    rows = held.mapInArrow(cut, "first long, ids array<long>").collect()
    return [i for row in sorted(rows) for i in row["ids"]]
