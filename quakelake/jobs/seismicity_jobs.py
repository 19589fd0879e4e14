"""Jobs that look for seismic patterns in the fact table.

The landed tables cover few months and few quakes per area, so clusters use a looser
link and recurrence rates fewer quakes than the operators' defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakelake.jobs.inputs import load
from quakelake.operators import seismicity

MAX_LINK = -4.0
MIN_QUAKES = 10


def quake_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quake with its most likely trigger, its cluster's mainshock and size."""
    return seismicity.quake_clusters(load(spark, data_dir, "quake_facts"), MAX_LINK)


QUAKE_CLUSTERS_SQL = f"""
WITH RECURSIVE q AS (SELECT event_id, event_datetime AS t, magnitude AS m, latitude AS lat, longitude AS lon
                     FROM quake_facts WHERE magnitude_valid AND latitude IS NOT NULL AND longitude IS NOT NULL),
apart AS (SELECT b.event_id, a.event_id AS parent, a.m, (epoch_us(b.t) - epoch_us(a.t)) / (365.25 * 86400000000.0) AS years,
                 greatest(1.0, 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS km
          FROM q a JOIN q b ON a.t < b.t),
links AS (SELECT event_id, parent, log10(years) + 1.6 * log10(km) - m AS link FROM apart),
parents AS (SELECT event_id, parent FROM links WHERE link <= {MAX_LINK}
            QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY link, parent DESC) = 1),
tree AS (SELECT event_id, event_id AS root FROM q WHERE event_id NOT IN (SELECT event_id FROM parents)
         UNION ALL SELECT p.event_id, tree.root FROM parents p JOIN tree ON p.parent = tree.event_id)
SELECT q.event_id, parent AS parent_event_id,
       first_value(q.event_id) OVER (PARTITION BY root ORDER BY m DESC, t, q.event_id) AS mainshock_event_id,
       count(*) OVER (PARTITION BY root) AS cluster_size
FROM q JOIN tree USING (event_id) LEFT JOIN parents USING (event_id)
"""


def unusual_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas that shake far more often than they lately did, by date."""
    return seismicity.unusual_activity(load(spark, data_dir, "quake_facts"))


UNUSUAL_ACTIVITY_SQL = """
WITH q AS (SELECT CAST(floor(latitude / 2) * 2 AS INT) AS south, CAST(floor(longitude / 2) * 2 AS INT) AS west, event_date
           FROM quake_facts WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
counted AS (SELECT d.south, d.west, d.event_date, count(*) FILTER (q.event_date > d.event_date - 7) AS quake_count,
                   count(*) FILTER (q.event_date <= d.event_date - 7) / 4.0 AS expected_count
            FROM (SELECT DISTINCT * FROM q) d JOIN q ON q.south = d.south AND q.west = d.west
             AND q.event_date BETWEEN d.event_date - 34 AND d.event_date
            WHERE d.event_date - 34 >= (SELECT min(event_date) FROM q) GROUP BY ALL)
SELECT *, quake_count >= 5 AND quake_count > 3 * expected_count AS unusual FROM counted
"""


def strong_quake_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many quakes of magnitude 6 or more to expect a year in each area."""
    return seismicity.strong_quake_recurrence(load(spark, data_dir, "quake_facts"), min_quakes=MIN_QUAKES)


STRONG_QUAKE_RECURRENCE_SQL = f"""
WITH q AS (SELECT CAST(floor(latitude / 5) * 5 AS INT) AS south, CAST(floor(longitude / 5) * 5 AS INT) AS west,
                  round(magnitude, 1) AS m, event_date
           FROM quake_facts WHERE magnitude_valid AND latitude IS NOT NULL AND longitude IS NOT NULL),
peaks AS (SELECT south, west, m AS completeness FROM q GROUP BY south, west, m
          QUALIFY row_number() OVER (PARTITION BY south, west ORDER BY count(*) DESC, m DESC) = 1),
fits AS (SELECT south, west, completeness, count(*) AS quakes,
                CASE WHEN count(*) >= {MIN_QUAKES} THEN log10(exp(1)) / (avg(m) - completeness + 0.05) END AS b_value
         FROM q JOIN peaks USING (south, west) WHERE m >= completeness GROUP BY south, west, completeness)
SELECT *, quakes * pow(10, -b_value * (6 - completeness))
          / (SELECT (max(event_date) - min(event_date) + 1) / 365.25 FROM q) AS yearly_strong FROM fits
"""
