"""Quality rules whose thresholds follow each language and source.

Every document is measured, the measures of each (language, source) group are
summed up in mergeable quantile sketches, and a document fails where it stands
far outside the spread of its own group.  Groups may have habits, such as symbols in
technical texts, but only within bounds around their language and all documents, so
that a source full of junk can't set its own standard.  The smaller a group, the more its
figures lean on its language.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.llm.staging import staged

WINDOW_WORDS = 5

#: How many spreads a document may stand off its group's median.  A spread reaches from the
#: median to the 16th or the 84th percentile, whichever is nearer: junk widens one side only.
SPREADS = 6.0

#: Deviations up to this much never count: symbols per word, share of repeated lines, word length.
ALLOWED = {"symbol_rate": 0.1, "dup_line_rate": 0.4, "word_length": 0.5}

#: Habits of a source count up to here: a rate this far above the median of the language, or
#: of all documents, fails even where its whole source is like that.
FARTHEST = {"symbol_rate": 0.5, "dup_line_rate": 0.7}

#: A group's figures count as much as its language's once it has this many documents, and
#: ever more beyond.
EVEN_GROUP = 100

#: Quantiles are exact for up to so many documents.  Beyond, they depend a little on chance.
SKETCH_SIZE = 2048

_WORD = r"[^\x20\x09-\x0D]"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text holds more than once."""

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            F.array_sort(places),
            start,
            lambda done, i: F.struct(
                (done["words"] + i + WINDOW_WORDS - F.greatest(done["end"], i)).alias("words"), (i + WINDOW_WORDS).alias("end")
            ),
        )["words"]

    def repeated(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return _with(
            ranked,
            lambda r: covered(
                F.transform(
                    F.filter(
                        r,
                        lambda x, i: F.coalesce(x["hash"] == F.get(r, i - 1)["hash"], F.lit(False))
                        | F.coalesce(x["hash"] == F.get(r, i + 1)["hash"], F.lit(False)),
                    ),
                    lambda x: x["at"],
                )
            ),
        )

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW_WORDS + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW_WORDS)))

    def counted(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(repeated(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_with(hashes, lambda h: _with(windows(h), counted)))


def measured(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, source, n_words, word_chars, n_symbols, n_lines
    (with a word), n_dup_lines and n_repeat_words.  A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = documents.select(
        "doc_id",
        "lang",
        "source",
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    return words.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def _rates() -> dict[str, Column]:
    """The rates by name; null for a text without words."""
    return {
        "symbol_rate": F.try_divide("n_symbols", "n_words"),
        "dup_line_rate": F.try_divide("n_dup_lines", "n_lines"),
        "word_length": F.try_divide("word_chars", "n_words"),
    }


def thresholds(measures: DataFrame) -> DataFrame:
    """Median and spread of each rate for every (lang, source): <rate>_mid and
    <rate>_spread, weighed with those of the language by the group's size, and the same of the language (lang_<rate>_...) and of all documents
    (all_<rate>_...)."""
    rates = {**_rates(), "size": F.sqrt(F.col("n_words").cast("double"))}
    sketches = (
        measures.where("n_words > 0")
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(rate, SKETCH_SIZE).alias(name) for name, rate in rates.items()])
    )
    sketches = staged(sketches, "quality-sketches")
    whole = sketches.groupBy(F.col("lang").alias("whole_lang")).agg(
        *[F.kll_merge_agg_double(name).alias(f"whole_{name}") for name in rates]
    )
    total = whole.agg(*[F.kll_merge_agg_double(f"whole_{name}").alias(f"total_{name}") for name in rates])
    both = sketches.join(whole, F.col("lang").eqNullSafe(F.col("whole_lang"))).crossJoin(total)
    cuts, weight = [], F.col("n") / (F.col("n") + EVEN_GROUP)
    for name in rates:
        found = {}
        for level, sketch in (("", name), ("lang_", f"whole_{name}"), ("all_", f"total_{name}")):
            lower, middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.16, 0.5, 0.84))
            found[level] = middle, F.least(middle - lower, upper - middle)
        found[""] = tuple(weight * own + (1 - weight) * whole for own, whole in zip(found[""], found["lang_"], strict=True))
        for level, (middle, spread) in found.items():
            cuts += [middle.alias(f"{level}{name}_mid"), spread.alias(f"{level}{name}_spread")]
    return both.select("lang", "source", *cuts)


def judged(measures: DataFrame, passed: Column) -> DataFrame:
    """Adds ``kept`` to ``measures``: ``passed``, and no rate far outside the
    document's group, nor very far outside its language or all documents.  Too many symbols or repeated lines fail, and too long or
    too short words; short texts, whose averages vary more, get more room."""
    cuts = thresholds(measures).withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    room = F.greatest(F.lit(1.0), F.try_divide(F.col("size_mid"), F.sqrt(F.col("n_words").cast("double"))))
    fails = F.lit(False)
    for name, rate in _rates().items():
        # Usual word lengths differ between languages.
        for level in ("", "lang_") if name == "word_length" else ("", "lang_", "all_"):
            off = rate - F.col(f"{level}{name}_mid")
            off = F.abs(off) if name == "word_length" else off
            usual = F.greatest(F.lit(ALLOWED[name]), SPREADS * F.col(f"{level}{name}_spread"))
            fails = fails | (off > (F.greatest(F.lit(FARTHEST[name]), usual) if level and name in FARTHEST else usual) * room)
    kept = F.coalesce(passed & ~fails, F.lit(False))
    return measures.join(cuts, same, "left").select(*measures.columns, kept.alias("kept"))
