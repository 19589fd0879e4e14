"""Data-quality checks.

Each check returns the violating rows as a DataFrame; an empty result means
the check passes.  ``check_suite`` evaluates many checks at once: all row
predicates of a table are counted in one aggregate (one scan per table) and
only the uniqueness check, which needs its own grouping by key, adds a
second aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.classify import DEPTH_CATEGORIES, MAGNITUDE_CATEGORIES
from quakelake.functions.status import PIPELINE_STATUSES
from quakelake.functions.timeparts import hours_between, instant_literal
from quakelake.operators.merge import high_water_mark

# National bounding box; the edges are inside.
LATITUDE_RANGE = (-11.0, 6.0)
LONGITUDE_RANGE = (95.0, 141.0)

# Events dated further ahead of the run time than this point to a bad parse.
FUTURE_TOLERANCE = "INTERVAL 1 HOUR"

# Source freshness of the raw table, in hours since its newest ingestion.
SOURCE_WARN_HOURS = 2.0
SOURCE_ERROR_HOURS = 12.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duplicated_values(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row:
    ``table_name, value, occurrences``.  Partial counts are combined before
    the shuffle, so a hot value costs one row per task."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(column).cast("string").alias("value"), "occurrences")
    )


def null_rows(df: DataFrame, columns: Sequence[str], table_name: str, id_column: str = "event_id") -> DataFrame:
    """One row per row and required column that is null:
    ``table_name, column_name, <id_column>``; one scan for all columns."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    nulls = F.filter(flags, lambda x: x.isNotNull())
    return df.select(F.col(id_column), F.explode(nulls).alias("column_name")).select(
        F.lit(table_name).alias("table_name"), "column_name", id_column
    )


def unexpected_values(df: DataFrame, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct non-null values outside each column's allowed list, matched
    exactly: ``column_name, value, occurrences``."""
    bad = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(*values),
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
            )
            for c, values in allowed.items()
        ]
    )
    found = df.select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b")).select("b.*")
    return found.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def outside_box(
    latitude: Column | str = "latitude",
    longitude: Column | str = "longitude",
    lat_range: tuple[float, float] = LATITUDE_RANGE,
    lon_range: tuple[float, float] = LONGITUDE_RANGE,
) -> Column:
    """True when either half lies outside its range.  A null half never fails
    by itself; with both halves null the result is null (passes)."""
    lat, lon = _col(latitude), _col(longitude)
    return (
        (lat < F.lit(lat_range[0]))
        | (lat > F.lit(lat_range[1]))
        | (lon < F.lit(lon_range[0]))
        | (lon > F.lit(lon_range[1]))
    )


def not_positive(magnitude: Column | str = "magnitude") -> Column:
    return _col(magnitude) <= F.lit(0.0)


def in_future(ts: Column | str, as_of: Column) -> Column:
    return _col(ts) > (as_of + F.expr(FUTURE_TOLERANCE))


def outside_bounding_box(staged: DataFrame) -> DataFrame:
    return staged.where(outside_box()).select("event_id", "latitude", "longitude")


def magnitude_not_positive(staged: DataFrame) -> DataFrame:
    return staged.where(not_positive()).select("event_id", "magnitude")


def future_events(staged: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    return staged.where(in_future("event_datetime", instant_literal(as_of))).select("event_id", "event_datetime")


def source_freshness(
    raw: DataFrame,
    as_of: datetime | str | None = None,
    warn_hours: float = SOURCE_WARN_HOURS,
    error_hours: float = SOURCE_ERROR_HOURS,
    loaded_at: str = "ingestion_time",
) -> DataFrame:
    """Age of the newest ingestion in hours (not rounded), graded
    ``pass`` / ``warn`` / ``error``."""
    age = F.col("age_hours")
    return (
        raw.agg(F.max(loaded_at).alias("max_loaded_at"))
        .withColumn("age_hours", hours_between(instant_literal(as_of), F.col("max_loaded_at")))
        .withColumn(
            "status",
            F.when(age > F.lit(error_hours), F.lit("error"))
            .when(age > F.lit(warn_hours), F.lit("warn"))
            .otherwise(F.lit("pass")),
        )
    )


@dataclass
class TableChecks:
    """The checks declared for one table.

    ``row_checks`` maps a check name to a predicate that is true on a
    violating row; ``accepted`` maps a column to its allowed values (the
    failure count is the number of distinct bad values); ``unique`` names
    columns whose duplicated values are failures.
    """

    table_name: str
    df: DataFrame
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    row_checks: Mapping[str, Column] = field(default_factory=dict)

    def failure_counts(self) -> DataFrame:
        """``table_name, check_name, failures`` for every check, from one
        aggregate over the table plus one grouping per unique column."""
        measures: list[tuple[str, Column]] = []
        for c in self.not_null:
            measures.append((f"not_null_{c}", F.count_if(F.col(c).isNull())))
        for c, values in self.accepted.items():
            bad = F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.col(c))
            measures.append((f"accepted_values_{c}", F.count_distinct(bad)))
        for name, pred in self.row_checks.items():
            measures.append((name, F.count_if(F.coalesce(pred, F.lit(False)))))
        parts = []
        if measures:
            row = self.df.agg(*[m.cast("bigint").alias(n) for n, m in measures])
            parts.append(
                row.unpivot([], [n for n, _ in measures], "check_name", "failures").select(
                    F.lit(self.table_name).alias("table_name"), "check_name", "failures"
                )
            )
        for c in self.unique:
            dup = duplicated_values(self.df, c, self.table_name).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                dup.select(
                    F.lit(self.table_name).alias("table_name"),
                    F.lit(f"unique_{c}").alias("check_name"),
                    F.col("failures").cast("bigint"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_checks(tables: Sequence[TableChecks]) -> DataFrame:
    """``table_name, check_name, failures, passed`` for every check of every
    table.  Every check is evaluated even when others fail."""
    out = None
    for t in tables:
        counts = t.failure_counts()
        out = counts if out is None else out.unionByName(counts)
    return out.withColumn("passed", F.col("failures") == F.lit(0))


def violating_rows(queries: Mapping[str, DataFrame], column: str = "event_id") -> DataFrame:
    """``check_name`` and ``column`` of every row that any of the named queries
    returns.  A query may read any tables; each row it returns is a failure."""
    found = [rows.select(F.lit(name).alias("check_name"), column) for name, rows in queries.items()]
    return reduce(DataFrame.unionByName, found)


def query_results(names: Sequence[str], violations: DataFrame) -> DataFrame:
    """``check_name, failures, passed`` for every name, also those without violations."""
    checks = violations.sparkSession.createDataFrame([(n,) for n in names], "check_name string")
    counts = violations.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    failures = F.coalesce("failures", F.lit(0))
    return checks.join(counts, "check_name", "left").select("check_name", failures.alias("failures"), (failures == 0).alias("passed"))


def lost_or_outdated(raw: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    """Queries for quakes that incremental loads lost or left outdated."""
    newest = high_water_mark(facts, "event_datetime")
    due = raw.where(F.lit(False) if newest is None else F.col("datetime") <= newest)
    values = ("magnitude", "depth_km", "wilayah", "dirasakan")
    now = raw.select("event_id", F.struct(*values).alias("now"))
    return {
        "missing_fact": due.join(facts.select("event_id"), "event_id", "left_anti").select("event_id").distinct(),
        "outdated_fact": facts.join(now, "event_id").where(F.struct(*values) != F.col("now")).select("event_id").distinct(),
        "orphaned_fact": facts.join(raw.select("event_id"), "event_id", "left_anti").select("event_id").distinct(),
    }


def declared_checks(
    staged: DataFrame,
    facts: DataFrame,
    summary: DataFrame,
    as_of: datetime | str | None = None,
    extra: Mapping[str, Mapping[str, Column]] | None = None,
) -> list[TableChecks]:
    """The fifteen checks declared for the staging table, the fact table and
    the summary.  ``extra`` adds user-written row predicates per table name
    (a predicate is true on a violating row)."""
    as_of_col = instant_literal(as_of)
    extra = extra or {}
    staged_rows = {
        "coordinates_in_box": outside_box(),
        "magnitude_positive": not_positive(),
        "no_future_events": in_future("event_datetime", as_of_col),
    }
    staged_rows.update(extra.get("staged_quakes", {}))
    return [
        TableChecks(
            "staged_quakes",
            staged,
            unique=["event_id"],
            not_null=["event_id", "event_datetime", "magnitude"],
            accepted={"magnitude_category": MAGNITUDE_CATEGORIES, "depth_category": DEPTH_CATEGORIES},
            row_checks=staged_rows,
        ),
        TableChecks(
            "quake_facts",
            facts,
            unique=["event_id"],
            not_null=["event_id", "event_datetime", "magnitude"],
            row_checks=dict(extra.get("quake_facts", {})),
        ),
        TableChecks(
            "quality_summary",
            summary,
            not_null=["pipeline_status"],
            accepted={"pipeline_status": PIPELINE_STATUSES},
            row_checks=dict(extra.get("quality_summary", {})),
        ),
    ]


def check_suite(
    staged: DataFrame,
    facts: DataFrame,
    summary: DataFrame,
    as_of: datetime | str | None = None,
    extra: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    return run_checks(declared_checks(staged, facts, summary, as_of, extra))


class GateFailed(RuntimeError):
    """Raised when the pipeline status is FAILED.  ``result`` carries what the
    run wrote before it stopped (set by the run that raises)."""

    def __init__(self, message: str, result: object = None):
        super().__init__(message)
        self.result = result


def sla_verdict(summary: DataFrame) -> DataFrame:
    """``pipeline_status, passed``: FAILED stops the run, WARNING passes."""
    return summary.select(
        "pipeline_status", F.coalesce(F.col("pipeline_status") != F.lit("FAILED"), F.lit(True)).alias("passed")
    )


def enforce_gate(verdict: DataFrame) -> None:
    """Raises ``GateFailed`` when the (one-row) verdict did not pass."""
    failed = verdict.where(~F.col("passed")).select("pipeline_status").limit(1).collect()
    if failed:
        raise GateFailed(f"pipeline status is {failed[0][0]}; the run stops here")
