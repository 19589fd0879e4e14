"""Landed feed polls: one row per HTTP poll of a feed, with the response body.

The body of a successful poll is ``{"Infogempa": {"gempa": [record, ...]}}``.
Bodies are parsed on the executors with ``from_json`` in FAILFAST mode, so a
successful poll whose body is not JSON fails the job instead of silently
becoming an empty poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelake import schemas
from quakelake.functions.parsing import instant_or_null, number_or_null
from quakelake.functions.timeparts import local_date

SUCCESS_STATUS = 200


def successful_polls(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """Polls answered with HTTP 200.  A poll landed twice has two identical
    rows with one ``poll_id``; ``dedupe`` keeps one of them."""
    ok = polls.where(F.col("http_status") == F.lit(SUCCESS_STATUS))
    return ok.dropDuplicates(["poll_id"]) if dedupe else ok


def payload_records(body: Column | str = "body") -> Column:
    """The record array at ``Infogempa.gempa``; an absent path (or a null body)
    gives an empty array, a body that is blank or not JSON fails the job."""
    b = F.col(body) if isinstance(body, str) else body
    # from_json reads a blank text as null; this one it rejects.
    text = F.when(b.rlike(r"^\s*$"), F.lit("blank body")).otherwise(b)
    parsed = F.from_json(text, schemas.PAYLOAD, {"mode": "FAILFAST"})
    return F.coalesce(parsed["Infogempa"]["gempa"], F.array().cast(schemas.RECORDS))


def with_records(polls: DataFrame) -> DataFrame:
    """Adds ``records`` (the parsed record array) and ``ingestion_date`` (the
    UTC date of ``polled_at``) and drops the body."""
    return polls.withColumn("records", payload_records("body")).withColumn(
        "ingestion_date", local_date(F.col("polled_at"))
    ).drop("body")


REQUIRED_KEYS = ("DateTime", "Coordinates", "Magnitude")


def with_sound_records(polls: DataFrame) -> DataFrame:
    """Like ``with_records``, but nothing fails the job: ``records`` holds the
    records that can be loaded, and ``rejects`` the others with their 0-based
    position, their text and ``bad_keys``, the required keys that are absent, null
    or unreadable.  A body that is not JSON is one reject without position or keys."""
    raw_texts = T.StructType([T.StructField("Infogempa", T.StructType([T.StructField("gempa", T.ArrayType(T.StringType()))]))])
    texts = F.coalesce(F.from_json("body", raw_texts)["Infogempa"]["gempa"], F.array().cast("array<string>"))

    def judged(text: Column, pos: Column) -> Column:
        record = F.from_json(text, schemas.RECORD)
        found = (instant_or_null(record["DateTime"]), record["Coordinates"], number_or_null(record["Magnitude"]))
        bad = [F.when(value.isNull(), F.lit(key)) for key, value in zip(REQUIRED_KEYS, found, strict=True)]
        return F.struct(pos.alias("pos"), F.array_compact(F.array(*bad)).alias("bad_keys"), text.alias("text"), record.alias("record"))

    not_json = F.col("body").isNotNull() & F.try_parse_json("body").isNull()
    no_keys = F.array().cast("array<string>").alias("bad_keys")
    body = F.struct(F.lit(None).cast("int").alias("pos"), no_keys, F.col("body").alias("text"))
    rejects = F.transform(F.filter("judged", lambda r: F.size(r["bad_keys"]) > 0), lambda r: r.dropFields("record"))
    return polls.withColumn("judged", F.transform(texts, judged)).select(
        *[c for c in polls.columns if c != "body"],
        local_date(F.col("polled_at")).alias("ingestion_date"),
        F.transform(F.filter("judged", lambda r: F.size(r["bad_keys"]) == 0), lambda r: r["record"]).alias("records"),
        F.when(not_json, F.array(body)).otherwise(rejects).alias("rejects"),
    )


def poll_records(polls: DataFrame) -> DataFrame:
    """One row per record of each poll: the poll's columns, ``pos`` (0-based
    position in the array) and ``record``.  Polls without records give no rows."""
    keep = [c for c in polls.columns if c not in ("body", "records")]
    src = polls if "records" in polls.columns else polls.withColumn("records", payload_records("body"))
    return src.select(*keep, F.posexplode("records").alias("pos", "record"))


def unwrap_payloads(polls: DataFrame) -> DataFrame:
    """One row per feed record of each successful poll, each poll counted once:
    ``poll_id, network, pos, record``."""
    ok = successful_polls(polls.select("poll_id", "network", "http_status", "body"), dedupe=True)
    return poll_records(ok.drop("http_status")).select("poll_id", "network", "pos", "record")
