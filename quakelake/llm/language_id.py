"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams of one
to three characters, in order of frequency.  A document's own list is compared
with each profile by the out-of-place distance: the sum, over the document's
n-grams, of how far each stands from its place in the profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE_SIZE = 400
_BLOCK_CHARS = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three characters, 21 bits a character.
    Words are runs of letters with a space on either side; no n-gram reaches
    into the next word.  A text without letters has none."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[chars]
    if not letter.any():
        return np.zeros(0, np.uint64)
    near = letter.copy()
    near[1:] |= letter[:-1]
    near[0] = True
    c = np.where(letter, chars, 32)[near].astype(np.uint64)
    pairs = c[:-1] << np.uint64(21) | c[1:]
    triples = pairs[:-1] << np.uint64(21) | c[2:]
    return np.concatenate([c[c != 32], pairs, triples[c[1:-1] != 32]])


def counted(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order and how often each occurs."""
    if not len(codes):
        return codes, np.zeros(0, np.int64)
    if weights is not None:
        order = np.argsort(codes)
        codes, weights = codes[order], weights[order]
    else:
        codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    if weights is None:
        return codes[first], np.diff(np.append(first, len(codes)))
    return codes[first], np.add.reduceat(weights, first)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes; of equally frequent ones the smaller code comes first."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of every profiled n-gram in each language; ``size`` where a language lacks it."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language at the smallest distance (of equals the first by name)
        and 1 minus that distance as a share of the largest possible."""
        codes = ngrams(text) if text else ()
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        own = most_frequent(*counted(codes), self.size)
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        places = np.where((self.codes[at] == own)[:, None], self.ranks[at], self.size)
        away = np.where(places < self.size, np.abs(places - np.arange(len(own))[:, None]), self.size).sum(0)
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / (self.size * len(own)))


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language in ``documents`` (columns text, lang).

    All rows with a text and a language are counted: tasks sum their own
    n-grams per language before the shuffle.  Only ``size`` n-grams a language
    reach the driver.  Rows with a null text or lang are skipped; without any
    other row there are no profiles and every prediction is ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, list[str]] = {}
        chars: dict[str, int] = {}
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add(lang: str) -> None:
            new = counted(ngrams(" ".join(texts.pop(lang))))
            chars[lang] = 0
            old = totals.get(lang)
            totals[lang] = counted(*map(np.concatenate, zip(old, new, strict=True))) if old else new

        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(lang, []).append(text)
                chars[lang] = chars.get(lang, 0) + len(text)
                if chars[lang] > _BLOCK_CHARS:
                    add(lang)
        for lang in list(texts):
            add(lang)
        for lang, (codes, n) in totals.items():
            names = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(codes), np.int64)))
            yield pa.record_batch([names, pa.array(codes.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    known = documents.where("text is not null and lang is not null").select("text", "lang")
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("place", F.row_number().over(by_frequency) - 1).where(F.col("place") < size)
    rows = top.select("lang", "gram", "place").toPandas()
    languages = sorted(rows["lang"].unique())
    codes = np.unique(rows["gram"].to_numpy(np.uint64))
    ranks = np.full((len(codes), len(languages)), size, np.int64)
    if len(rows):
        column = {lang: i for i, lang in enumerate(languages)}
        ranks[np.searchsorted(codes, rows["gram"].to_numpy(np.uint64)), rows["lang"].map(column)] = rows["place"]
    return Profiles(languages, codes, ranks, size)


def predicted_language(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text; ``und``
    with score 0 where the text is null or has no letter."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.closest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    return predict(text)


def identified(documents: DataFrame, profiles: Profiles, least_score: float = 0.0) -> DataFrame:
    """The documents whose language is recognised, with ``lang`` set to it.
    Texts that are null, without letters or below ``least_score`` are left out.
    Where no profile could be learned, every text with a letter stays, with a null ``lang``."""
    if not profiles.languages:
        return documents.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(None).cast("string"))
    guess = documents.withColumn("lang", predicted_language(F.col("text"), profiles))
    kept = guess.where((F.col("lang.lang") != UNKNOWN) & (F.col("lang.score") >= least_score))
    return kept.withColumn("lang", F.col("lang.lang"))
