"""Enrolment extract jobs over the ``enrolments`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import enrolment as plan
from tessera.sources.readers import read_csv, read_table
from tessera.sources.writers import show_report

ENROLMENT_SCHEMA = (
    "registrar string, enrolment_agency string, state string, district string, "
    "sub_district string, pin_code int, gender string, age int, ids_generated int, "
    "enrolments_rejected int, residents_providing_email int, residents_providing_mobile int")

ENROLMENTS_BY_STATE_SQL = "SELECT state, CAST(count(*) AS BIGINT) AS n FROM enrolments GROUP BY state"
ENROLMENTS_BY_AGENCY_SQL = ("SELECT enrolment_agency, CAST(count(*) AS BIGINT) AS n "
                            "FROM enrolments GROUP BY enrolment_agency")
DISTRICT_GENDER_COUNTS_SQL = """
SELECT district, CAST(count(*) FILTER (WHERE gender = 'M') AS BIGINT) AS n_male,
       CAST(count(*) FILTER (WHERE gender = 'F') AS BIGINT) AS n_female
FROM enrolments WHERE district IS NOT NULL GROUP BY district
HAVING count(*) FILTER (WHERE gender = 'M') > 0 AND count(*) FILTER (WHERE gender = 'F') > 0
"""
PIN_CODE_REPORT_SQL = """
SELECT CAST(count(DISTINCT pin_code) + max(CASE WHEN pin_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_with_null,
       CAST(count(DISTINCT pin_code) AS BIGINT) AS n_non_null
FROM enrolments
"""
STATE_GENDER_SHARE_SQL = """
WITH d AS (SELECT count(*) FILTER (WHERE ids_generated = 1) AS d FROM enrolments)
SELECT state, CASE WHEN max(d.d) = 0 THEN NULL
                   ELSE CAST(sum(ids_generated) AS DOUBLE) / CAST(max(d.d) AS DOUBLE) * 100.0 END AS pct
FROM enrolments, d WHERE gender = 'M' GROUP BY state
"""
TOP_STATES_BY_SHARE_SQL = f"""
SELECT state, pct FROM ({STATE_GENDER_SHARE_SQL}) s
ORDER BY pct DESC NULLS LAST, state ASC NULLS LAST LIMIT 3
"""
DISTRICT_SHARE_SQL = f"""
WITH top AS ({TOP_STATES_BY_SHARE_SQL}),
f AS (SELECT * FROM enrolments WHERE gender = 'F' AND state IN (SELECT state FROM top WHERE state IS NOT NULL)),
d AS (SELECT count(*) FILTER (WHERE ids_generated = 1) AS d FROM f)
SELECT state, district, CASE WHEN max(d.d) = 0 THEN NULL
       ELSE CAST(sum(ids_generated) AS DOUBLE) / CAST(max(d.d) AS DOUBLE) * 100.0 END AS pct
FROM f, d GROUP BY state, district
"""
TOP_DISTRICTS_SQL = f"""
SELECT state, district, pct, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY pct DESC NULLS LAST,
                                    district ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({DISTRICT_SHARE_SQL}) s) r WHERE rank <= 3
"""
REJECTIONS_SQL = """
SELECT district, gender, CAST(count(*) AS BIGINT) AS n FROM enrolments
WHERE enrolments_rejected = 1 GROUP BY district, gender
"""
TOP_REJECTIONS_SQL = f"""
SELECT district, gender, n, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY gender ORDER BY n DESC, district ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({REJECTIONS_SQL}) s) r WHERE rank <= 3
"""

AREA_TOTALS_SQL = """
WITH p AS (SELECT upper(trim(state, ' ')) AS state, upper(trim(district, ' ')) AS district,
                  upper(trim(sub_district, ' ')) AS sub_district, ids_generated AS g, enrolments_rejected AS r
           FROM enrolments),
t AS (SELECT 'all' AS level, NULL AS state, NULL AS district, NULL AS sub_district, sum(g) AS g, sum(r) AS r FROM p
      UNION ALL SELECT 'state', state, NULL, NULL, sum(g), sum(r) FROM p GROUP BY state
      UNION ALL SELECT 'district', state, district, NULL, sum(g), sum(r) FROM p GROUP BY state, district
      UNION ALL SELECT 'sub_district', state, district, sub_district, sum(g), sum(r) FROM p
      GROUP BY state, district, sub_district)
SELECT level, state, district, sub_district, CAST(g AS BIGINT) AS generated, CAST(r AS BIGINT) AS rejected,
       CASE WHEN g + r > 0 THEN CAST(r AS DOUBLE) / CAST(g + r AS DOUBLE) * 100.0 END AS rejected_pct
FROM t
"""


def _enrolments(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "enrolments")


def enrolments_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Number of extract rows per state, null a state of its own."""
    return plan.enrolments_by_state(_enrolments(spark, tables))


def enrolments_by_agency(spark: SparkSession, tables: str) -> DataFrame:
    """Number of extract rows per enrolment agency."""
    return plan.enrolments_by_agency(_enrolments(spark, tables))


def district_gender_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Male and female row counts per district that has both."""
    return plan.district_gender_counts(_enrolments(spark, tables))


def state_gender_share(spark: SparkSession, tables: str) -> DataFrame:
    """Male ids generated per state relative to single-id rows of the extract."""
    return plan.state_gender_share(_enrolments(spark, tables))


def top_states_by_share(spark: SparkSession, tables: str) -> DataFrame:
    """The three states with the highest male share."""
    return plan.top_states_by_share(_enrolments(spark, tables))


def district_share_in_top_states(spark: SparkSession, tables: str) -> DataFrame:
    """Female ids-generated share per district of the three top male-share states."""
    return plan.district_share_in_top_states(_enrolments(spark, tables))


def top_districts_per_state(spark: SparkSession, tables: str) -> DataFrame:
    """The three highest female-share districts in each top male-share state."""
    return plan.top_districts_per_state(_enrolments(spark, tables))


def rejections_by_district(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with exactly one rejected enrolment per district and gender."""
    return plan.rejections_by_district(_enrolments(spark, tables))


def top_rejection_districts(spark: SparkSession, tables: str) -> DataFrame:
    """For each gender, the three districts with most single-rejection rows."""
    return plan.top_rejection_districts(_enrolments(spark, tables))


def enrolment_area_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Identities generated and enrolments rejected per state, district and sub-district, with subtotals."""
    return plan.area_totals(_enrolments(spark, tables))


def approx_distinct_pin_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct non-null pin codes (HyperLogLog++)."""
    return plan.approx_distinct_pin_codes(_enrolments(spark, tables))


def enrolment_pin_code_report(spark: SparkSession, csv_path: str, show: int = 0,
                              null_value: str = "") -> DataFrame:
    """Distinct pin codes of an extract stored as CSV with a header row.

    With ``show`` the one-row result is printed as well.
    """
    counts = plan.distinct_pin_codes(read_csv(spark, csv_path, ENROLMENT_SCHEMA, header=True,
                                               null_value=null_value, by_name=True))
    return show_report(counts, show)
