"""Language identification: word frequencies first, character n-grams for words never seen.

Every word known in some language adds its log relative frequency per language. A word that no
language knows is scored by its longest known character n-grams instead (order 4, then 3, 2, 1).
The language with the best mean over all words wins.

The model is fitted on a bounded sample of labelled documents and holds a bounded number of words
and n-grams per language, so it is small enough to broadcast; prediction reads every whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
ORDERS = (4, 3, 2, 1)
CACHED_WORDS = 100_000


def grams(word: str, order: int) -> list[str]:
    """Character n-grams of a word marked with a blank at both ends."""
    padded = f" {word} " if order > 1 else word
    return [padded[i:i + order] for i in range(len(padded) - order + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """``scores[order][rows[order][item]]`` holds an item's log10 frequency per language; order 0 is words."""

    languages: list[str]
    prior: np.ndarray
    rows: dict[int, dict[str, int]]
    scores: dict[int, np.ndarray]

    def word_score(self, word: str) -> np.ndarray:
        known = self.rows[0].get(word)
        if known is not None:
            return self.scores[0][known]
        for order in ORDERS:
            found = [i for g in grams(word, order) if (i := self.rows[order].get(g)) is not None]
            if found:
                return self.scores[order][found].mean(axis=0)
        return np.zeros(len(self.languages))

    def predictor(self) -> "Predictor":
        return Predictor(self)


class Predictor:
    """Scores texts, remembering the vectors of a bounded number of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.index: dict[str, int] = {}
        self.table = np.zeros((1024, len(model.languages)))

    def _add(self, word: str) -> int:
        i = len(self.index)
        if i == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[i] = self.model.word_score(word)
        self.index[word] = i
        return i

    def __call__(self, text: str | None) -> tuple[str, float]:
        """(language, share of the winner among all languages' mean word likelihoods)."""
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self.index) > CACHED_WORDS:
            self.index.clear()
        get, add = self.index.get, self._add
        rows = [i if (i := get(w)) is not None else add(w) for w in words]
        mean = (self.model.prior + self.table[rows].sum(axis=0)) / (len(words) + 1)
        best = int(np.argmax(mean))
        return self.model.languages[best], float(1 / np.sum(10 ** (mean - mean[best])))


def fit_language_model(labelled: DataFrame, docs_per_language: int = 2000, items_per_language: int = 20_000,
                       ) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang).

    About ``docs_per_language`` documents of each language are read, chosen by a hash of their id,
    and the ``items_per_language`` most frequent words and n-grams of each order are kept, so the
    model is bounded by the number of languages. Rows without text or language are skipped; with
    none left the model knows no language and every text is undetermined.
    """
    rows = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return model_from_counts([], np.zeros(0), [])
    buckets = 1 << 20
    cut = F.create_map(*[F.lit(x) for k in languages
                         for x in (k, int(np.ceil(buckets * min(1.0, docs_per_language / sizes[k]))))])
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) < cut[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in WORD.findall(t.lower()))
                for order in (0, *ORDERS):
                    items: Counter = words if order == 0 else Counter()
                    if order:
                        for w, n in words.items():
                            for g in grams(w, order):
                                items[g] += n
                    if items:
                        yield pd.DataFrame({"lang": lang, "ord": order, "item": list(items), "n": list(items.values())})

    counts = (sample.select("text", "lang").mapInPandas(count, "lang string, ord int, item string, n long")
              .groupBy("lang", "ord", "item").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang", "ord").orderBy(F.desc("n"), "item")
    kept = counts.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= items_per_language).drop("r")
    return model_from_counts(languages, np.array([sizes[k] for k in languages], dtype=float),
                             kept.toPandas().itertuples(index=False))


def model_from_counts(languages: list[str], sizes: np.ndarray, counts: Iterable[tuple]) -> LanguageModel:
    """``counts``: (language, order, item, n). An item unseen in a language counts as half a time."""
    at = {k: i for i, k in enumerate(languages)}
    rows: dict[int, dict[str, int]] = {o: {} for o in (0, *ORDERS)}
    cells: dict[int, list[tuple[int, int, int]]] = {o: [] for o in rows}
    for lang, order, item, n in counts:
        cells[order].append((rows[order].setdefault(item, len(rows[order])), at[lang], n))
    scores = {}
    for order, found in cells.items():
        table = np.full((len(rows[order]), len(languages)), 0.5)
        if found:
            row, column, n = np.array(found).T
            table[row, column] = n
            table = np.log10(table / table.sum(axis=0))
        scores[order] = table
    return LanguageModel(languages, np.log10(sizes / sizes.sum()), rows, scores)


def language_columns(model: LanguageModel, docs: DataFrame, text: str | Column = "text") -> Column:
    """A struct column (lang_pred, score) for each whole text of ``docs``.

    ``und`` with score 0 stands for a null text or one without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = shared.value.predictor()
        for texts in batches:
            found = [predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([k for k, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())], ["lang_pred", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score for every row of ``docs``; other columns are neither read nor kept."""
    return docs.select("doc_id", language_columns(model, docs).alias("found")).select("doc_id", "found.*")
