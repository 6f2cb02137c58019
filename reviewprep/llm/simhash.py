"""Near duplicates by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint bit is set if more than half of the document's word shingles have it set in their
hash. Documents link if their fingerprints differ in few bits, and connected documents form a group.

Candidates are found without comparing all pairs. The 64 bits are cut into three segments, so with
two differing bits at least one segment is free of errors and the next one has two at most. The
binary Golay code (23, 12) puts every 23-bit word within three bits of exactly one codeword. Decoding
a segment and everything one bit away from it gives a few codeword indices, and two segments at most
two bits apart share one of them, because a word in between is one bit from both. The join key is
therefore an error-free segment with a codeword index of the next.

Keys with few fingerprints are verified pair by pair inside one array. The fingerprints of crowded
keys meet at words in between instead: two fingerprints are at most two bits apart exactly if some
64-bit word is at most one bit from each, and no word has more than 65 such fingerprints. That keeps
every link of a group with any number of near copies, without listing its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.llm.components import connected_components
from reviewprep.llm.tables import small_side
from reviewprep.session import write_temp_table

MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width; each fits a 23-bit code word
CROWDED = 200
HASHES_AT_ONCE = 1 << 16
GENERATOR = 0b101011100011  # of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Words are separated by ASCII whitespace, and A-Z count as a-z. Shingles are ``shingle`` words
    joined by a blank, repeats included; a shorter text is one shingle. They are hashed by XXH64 with
    seed 42.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(min(shingle, len(words))))))
    ones, total = np.zeros(64, dtype=np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``code`` (long) for each row of ``docs``, over the whole text."""

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return docs.select("doc_id", code("text").alias("code"))


def _syndromes() -> np.ndarray:
    """The remainder of each 12-bit and 11-bit half of a word, by the generator polynomial."""
    unit = []
    for bit in range(23):
        r = 1 << bit
        for high in range(bit, 10, -1):
            if r >> high & 1:
                r ^= GENERATOR << (high - 11)
        unit.append(r)
    low, high = np.zeros(1 << 12, dtype=np.int32), np.zeros(1 << 11, dtype=np.int32)
    for bit in range(12):
        low[np.arange(1 << 12) >> bit & 1 == 1] ^= unit[bit]
    for bit in range(11):
        high[np.arange(1 << 11) >> bit & 1 == 1] ^= unit[12 + bit]
    return low, high


class GolayCode:
    """Decodes 23-bit words to the index of the only codeword within three bits."""

    def __init__(self):
        self.low, self.high = _syndromes()
        bits = 1 << np.arange(23)
        one = np.concatenate([[0], bits])
        patterns = np.unique(one[:, None, None] ^ one[None, :, None] ^ one[None, None, :])
        self.error = np.zeros(1 << 11, dtype=np.int32)
        self.error[self.syndrome(patterns)] = patterns

    def syndrome(self, words: np.ndarray) -> np.ndarray:
        return self.low[words & 0xFFF] ^ self.high[words >> 12]

    def index(self, words: np.ndarray) -> np.ndarray:
        return (words ^ self.error[self.syndrome(words)]) >> 11


def fuzzy_keys(codes: np.ndarray, golay: GolayCode) -> list[np.ndarray]:
    """For each code its distinct join keys; codes at most two bits apart share one."""
    codes = codes.astype(np.int64)
    rows = []
    for s, (first, width) in enumerate(SEGMENTS):
        at, next_width = SEGMENTS[(s + 1) % len(SEGMENTS)]
        exact = codes >> first & (1 << width) - 1
        near = (codes >> at & (1 << next_width) - 1)[:, None] ^ np.concatenate([[0], 1 << np.arange(next_width)])
        rows.append((s << 22 | exact)[:, None] << 12 | golay.index(near))
    keys = np.sort(np.concatenate(rows, axis=1), axis=1)
    fresh = np.ones(keys.shape, dtype=bool)
    fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return [k[f] for k, f in zip(keys, fresh)]


def spanning_links(codes: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (smallest id of its part, id) that connect what close codes connect, one for each id."""
    codes = codes.view("u8")  # numpy counts the bits of a signed number's absolute value
    close = np.bitwise_count(codes[:, None] ^ codes) <= max_bits
    label = np.arange(len(codes))
    while True:
        low = np.where(close, label, len(codes)).min(axis=1)
        if (low == label).all():
            break
        label = low
    return [(int(ids[a]), int(ids[b])) for b, a in enumerate(label) if a != b]


def similar_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) between the ids of ``codes`` (id, code: long, codes distinct) that connect
    exactly the codes reachable over steps of at most ``max_bits`` (0 to 2) bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        golay = GolayCode()
        for batch in batches:
            yield pd.Series(fuzzy_keys(batch.to_numpy(), golay), dtype=object)

    @F.pandas_udf("array<struct<src: long, dst: long>>")
    def verified(members: pd.Series) -> pd.Series:
        def links(group) -> list[dict]:
            code = np.array([m["code"] for m in group], dtype=np.int64)
            ids = np.array([m["id"] for m in group], dtype=np.int64)
            return [{"src": a, "dst": b} for a, b in spanning_links(code, ids, max_bits)]
        return members.map(links)

    keyed = codes.select("id", "code", F.explode(keys("code")).alias("key"))
    crowded = small_side(write_temp_table(
        keyed.groupBy("key").count().filter(F.col("count") > CROWDED).select("key"), "crowded-keys"))
    few = (keyed.join(crowded, "key", "left_anti").groupBy("key")
           .agg(F.collect_list(F.struct("id", "code")).alias("members")).filter(F.size("members") > 1)
           .select(F.explode(verified("members")).alias("link")).select("link.*"))
    many = keyed.join(crowded, "key", "left_semi").select("id", "code").distinct()
    return few.union(_links_by_midpoint(many, max_bits)).distinct()


def _links_by_midpoint(codes: DataFrame, max_bits: int) -> DataFrame:
    flips = [F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64))]
    if max_bits == 0:
        flips = flips[:1]
    between: Column = F.explode(F.transform(F.array(*flips), lambda f: f.bitwiseXOR(F.col("code"))))
    met = codes.select("id", "code", between.alias("word")).groupBy("word")
    if max_bits == 1:
        # Only codes that are themselves the word in between are one bit from the others.
        met = met.agg(F.collect_list("id").alias("ids"),
                      F.max(F.when(F.col("code") == F.col("word"), F.col("id"))).alias("own"))
        return (met.filter("own is not null and size(ids) > 1")
                .select(F.col("own").alias("src"), F.explode("ids").alias("dst")).filter("src <> dst"))
    met = met.agg(F.collect_list("id").alias("ids")).filter(F.size("ids") > 1)
    return met.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst")).filter("src <> dst")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at most
    ``max_bits`` bits, the document itself included. Texts without words (null, empty, blank) have
    fingerprint zero and link like any other. Repeated rows stay repeated. Rows with a null doc_id
    take part, but name no component. Other columns are neither read nor kept.
    """
    prints = write_temp_table(fingerprints(docs, shingle), "fingerprints")
    groups = write_temp_table(prints.groupBy("code").agg(F.min("doc_id").cast("long").alias("id")), "codes")
    linked = connected_components(similar_links(groups.filter("id is not null"), max_bits))
    named = groups.join(linked, groups["id"] == linked["vertex"], "left").select(
        F.col("code").alias("group_code"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, prints["code"] == named["group_code"]).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
