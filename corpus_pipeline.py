"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's ``docs``.  All but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakelake.llm import language_id, line_dedup, mixing, near_duplicates, packing
from quakelake.llm.jobs import vocabulary_path
from quakelake.llm.staging import staged, use_small_batches


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets ``lang`` from the text, by profiles learned from the labelled
    documents; documents without a recognisable language go."""
    use_small_batches(spark)
    return language_id.identified(docs, language_id.learn_profiles(docs))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that many sources share out of all but their first document."""
    return line_dedup.without_boilerplate(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    use_small_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target shares."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence.  The
    pieces carry their token ids, so ``packing.sequences`` puts the sequences together."""
    use_small_batches(spark)
    pieces = packing.in_turn(packing.token_pieces(docs, vocabulary_path()))
    return packing.packed_where_made(staged(pieces, "pieces", "zstd"))


STAGES = [
    ("language", identify_language),
    ("boilerplate lines", remove_boilerplate_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
