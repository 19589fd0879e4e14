"""Removing boilerplate lines that many sites share.

How many sites a line appears on is estimated with one HyperLogLog sketch per
distinct line; the sketches merge as the rows are aggregated.  Only lines whose
estimate is too close to the threshold to decide get an exact distinct count.

The larger a collection, the more sites share a line like "And." by chance.  A line
is therefore boilerplate only if it occurs far more often than its words would
make it, put together at random as often as there are lines of its length.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.llm.staging import staged

BOILERPLATE_SITES = 10

#: A line that words put together at random would give at least this share of its
#: occurrences is ordinary text.
CHANCE_SHARE = 0.25

#: log2 of the sketch's buckets, and three of its standard errors.
_SKETCH_BITS = 12
_MARGIN = 3 * 1.04 / 2 ** (_SKETCH_BITS / 2)


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """Equal for lines that differ only in surrounding white space; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _split_words(text: Column) -> Column:
    """The words of a text without punctuation, and maybe empty ones at its ends."""
    return F.split(text, r"[^\p{L}\p{N}]+")


def _word_key(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _word_keys(text: Column) -> Column:
    """The words of a text without case and punctuation, hashed."""
    return F.transform(F.filter(_split_words(text), lambda w: w != ""), _word_key)


def _word_count(text: Column) -> Column:
    """The number of ``_word_keys``, without making them."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+"))


def _expected(documents: DataFrame, lines: DataFrame, shared: DataFrame) -> DataFrame:
    """How many occurrences of each ``shared`` line chance explains: line, expected.
    A line of n words is expected as often as there are lines of n words, times
    the shares its words have among all words."""
    # Hashed after they are exploded: lambdas over arrays run outside of generated code.
    words = documents.select(F.explode(_split_words(F.col("text"))).alias("word")).where("word != ''")
    words = words.groupBy(_word_key(F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("times"))
    words = staged(words, "line-words")
    total = words.agg(F.sum("times").alias("all_words"))
    wordings = documents.join(shared.select(F.col("home").alias("doc_id")).distinct(), "doc_id", "left_semi")
    wordings = wordings.select("doc_id", F.explode(_lines(F.col("text"))).alias("wording")).withColumn("line", _line_key(F.col("wording")))
    wordings = wordings.join(shared.select("line", F.col("home").alias("doc_id")), ["line", "doc_id"], "left_semi").dropDuplicates(["line"])
    made_of = wordings.select("line", _word_keys(F.col("wording")).alias("words"))
    of_length = lines.groupBy("n_words").agg(F.count(F.lit(1)).alias("of_length"))
    share = F.sum(F.ln(F.col("times") / F.col("all_words")))
    chance = made_of.select("line", F.size("words").alias("n_words"), F.explode("words").alias("word")).join(words, "word").join(total)
    chance = chance.groupBy("line", "n_words").agg(share.alias("share")).join(of_length, "n_words")
    return chance.select("line", (F.exp("share") * F.col("of_length")).alias("expected"))


def boilerplate_lines(lines: DataFrame, least_sites: int = BOILERPLATE_SITES) -> DataFrame:
    """Lines found on at least ``least_sites`` sites: line, and ``home``, the
    smallest doc_id that has the line, and its occurrences.  ``lines`` has doc_id, site and line."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("home"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    sure, unsure = least_sites * (1 + _MARGIN) + 1, least_sites * (1 - _MARGIN) - 1
    estimated = staged(spread.where(F.col("sites") >= unsure), "line-spread")
    near = estimated.where(F.col("sites") < sure)
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line", "site").count()
        .groupBy("line").count().where(F.col("count") >= least_sites)
    )
    return estimated.where(F.col("sites") >= sure).unionByName(near.join(exact, "line", "left_semi")).select("line", "home", "occurrences")


def without_boilerplate(
    documents: DataFrame, least_sites: int = BOILERPLATE_SITES, site: str = "source", removed: str | None = None
) -> DataFrame:
    """``documents`` with the lines that at least ``least_sites`` sites share, and
    chance doesn't explain, taken out of every text but that of the line's first document (smallest
    doc_id), so no wording is lost from the collection.

    All rows and columns stay; ``n_chars``, if there is one, follows the new
    text.  ``removed`` names an added column with the number of lines taken
    out.  A null site counts as one site of its own.  A null text stays null,
    blank lines stay, and a text of boilerplate alone becomes empty.  Equal
    rows are treated alike.  The columns doc_id and text are required; any others
    may have any name.
    """
    row = F.xxhash64("doc_id", "text", site)
    sited = documents.select("doc_id", "text", F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site"), row.alias("row"))
    keyed = F.transform(_lines(F.col("text")), lambda x: F.struct(_line_key(x).alias("line"), _word_count(x).alias("n_words")))
    spelled = sited.select("row", "doc_id", "site", F.explode(F.array_distinct(keyed)).alias("found")).select("row", "doc_id", "site", "found.*")
    lines = staged(spelled.where("line is not null"), "lines")
    shared = staged(boilerplate_lines(lines, least_sites), "shared-lines")
    shared = shared.join(_expected(sited, lines, shared), "line", "left")
    shared = shared.where(F.coalesce("expected", F.lit(0.0)) < CHANCE_SHARE * F.col("occurrences"))
    drop = (
        lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("home")))
        .groupBy("row").agg(F.collect_set("line").alias("drop_lines"))
    )
    # The documents' own columns stay inside one, so none can clash with those added here.
    out = documents.select(row.alias("row"), F.struct(*documents.columns).alias("own")).join(drop, "row", "left")
    before = _lines(F.col("own.text"))
    after = F.filter(before, lambda x: ~F.coalesce(F.array_contains("drop_lines", _line_key(x)), F.lit(False)))
    text = F.when(F.col("drop_lines").isNull(), F.col("own.text")).otherwise(F.array_join(after, "\n"))
    columns = {c: F.col("own")[c] for c in documents.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    if removed:
        columns[removed] = F.when(F.col("drop_lines").isNull(), 0).otherwise(F.size(before) - F.size(after)).cast("long")
    return out.select(*[c.alias(name) for name, c in columns.items()])
