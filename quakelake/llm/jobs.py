"""Corpus jobs over a folder of landed tables.

Each takes ``(spark, data_dir)`` and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm import (
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    ngram_model,
    packing,
    phrases,
    quality_rules,
    repeated_passages,
    secret_scan,
    token_alignment,
    vector_search,
    warc,
)
from quakelake.llm.staging import shuffle_partitions, staged, use_small_batches
from quakelake.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the remainder of the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 1024 tokens,
    with a checksum of each piece's ids."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), vocabulary_path())
    summed = staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.packed(summed)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that many sources share taken out."""
    return line_dedup.without_boilerplate(_table(spark, data_dir, "documents"), removed="lines_removed")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.with_copies(documents, F.col("size")).select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"),
        "source",
        F.col("mix_copies").alias("copies"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document.  A quarter of the documents is
    held out: their labels are not learned from."""
    documents = _table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    profiles = language_id.learn_profiles(documents.where(~held_out))
    guess = documents.select(
        "doc_id", held_out.alias("held_out"), language_id.predicted_language(F.col("text"), profiles).alias("guess")
    )
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document and whether it is kept.
    Texts under ten words or with over a fifth of their words repeated fail at once."""
    measures = staged(quality_rules.measured(_table(spark, data_dir, "documents")), "measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality_rules.judged(measures, ~failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors most like every hundredth one, by integer inner product."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    scaled = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = _table(spark, data_dir, "embeddings").where(usable & F.col("vec_id").isNotNull())
    vectors = staged(vectors.select("vec_id", scaled.alias("vector")), "vectors")
    return vector_search.nearest(vectors.where("vec_id % 100 = 0"), vectors, 10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back, without its payload."""
    folder = run_folder(spark, "llm/archives")
    archives = staged(warc.write_archives(_table(spark, data_dir, "pages"), folder), "archive-list")
    pages = warc.read_archives(archives.repartition(shuffle_partitions(archives), "path"))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a bigram model of the collection.  A
    seventh of the documents is held out: the model doesn't learn from them."""
    documents = _table(spark, data_dir, "documents")
    held_out = _fold(7) == 2
    model = ngram_model.learn(documents.where(~held_out))
    return ngram_model.scored(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_words).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes or more, and a
    checksum of what remains."""
    cut = repeated_passages.without_repeats(_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    found = phrases.frequent_phrases(_table(spark, data_dir, "documents"))
    return phrases.best_collocations(phrases.collocations(found), 2000)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies cut every document, with a checksum of the groups that
    cover the same bytes, and how common its linked pairs of tokens are."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    alignments = token_alignment.aligned(_table(spark, data_dir, "documents"), vocabulary_path(), pieces)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    summed = staged(alignments.withColumn("groups_sha256", groups).drop("groups"), "alignments")
    return token_alignment.with_link_counts(summed).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, as ``kind:start:end``, with the number of
    those that their form gives away and a checksum of these."""
    scanned = secret_scan.scanned(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(by_form, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("secrets", lambda s: s["by_form"])
    counts = [number_of(kind) for kind in secret_scan.KINDS]
    return scanned.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
