"""Demographic jobs: the household segment export and segment mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwise.functions.bands import DEMOGRAPHIC_ATTRIBUTES, HOUSEHOLD_SIZES, INCOME_BANDS
from cartwise.functions.segments import SEGMENT_NAMES
from cartwise.operators import campaigns as camp
from cartwise.operators import demographics as ops
from cartwise.operators.rfm import household_rfm_scores
from cartwise.plans.common import lines, ratio_sql, table
from cartwise.plans.rfm import HOUSEHOLD_RFM_SCORES_SQL
from cartwise.session import ensure_checkpoint_dir
from cartwise.sources import csv_sink, csv_source, load_csv_tables
from cartwise.sources.versioned import scratch_table_path

# The tables that a full analysis starts from.
RAW_TABLES = ("basket_lines", "demographics", "assignments", "campaigns", "redemptions")


def _export(spark, base_dir):
    return ops.segment_export(
        household_rfm_scores(lines(spark, base_dir)), table(spark, base_dir, "demographics")
    )


def segment_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 export columns for every scored household, before writing."""
    return _export(spark, base_dir)


def rfm_segment_export(
    spark: SparkSession, base_dir: str, output_path: str | None = None
) -> DataFrame:
    """Raw purchase lines and demographics in, the 15-column household file out.

    Writes the CSV data set (to ``output_path``, or a fresh folder in the
    shared checkpoint folder), checks it, and returns the rows as written.
    """
    return write_segment_export(
        spark, base_dir, output_path or scratch_table_path(spark, "rfm_segments")
    )


def segment_export_from_csv(spark: SparkSession, csv_dir: str, output_path: str | None = None) -> DataFrame:
    """Five raw CSV tables in ``<csv_dir>/<name>.csv`` in, the household segment file out.

    The tables are loaded with their declared types and kept as Parquet in the
    shared checkpoint folder. Returns the rows as written.
    """
    tables = scratch_table_path(spark, "loaded")
    load_csv_tables(spark, csv_dir, tables, RAW_TABLES)
    return rfm_segment_export(spark, tables, output_path)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("household_key", T.LongType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(18, 2)),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_score", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        *[T.StructField(a, T.StringType()) for a in DEMOGRAPHIC_ATTRIBUTES],
    ]
)


def write_segment_export(spark: SparkSession, base_dir: str, output_path: str) -> DataFrame:
    """Write the household file as one CSV data set and check what was written.

    The output replaces earlier output at ``output_path``. The written rows
    are read back with the declared export schema; their count must equal the
    scored households and their width must be 15. Returns the written rows.
    """
    ensure_checkpoint_dir(spark)
    export = _export(spark, base_dir).checkpoint(eager=True)
    csv_sink(export, output_path)
    written = csv_source(spark, output_path, EXPORT_SCHEMA)
    expected = export.count()
    got = written.count()
    if got != expected or len(written.columns) != len(EXPORT_SCHEMA.fields):
        raise RuntimeError(
            f"export check failed: wrote {got} rows of width {len(written.columns)}, "
            f"expected {expected} rows of width {len(EXPORT_SCHEMA.fields)}"
        )
    return written


def segment_mix_by_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment mix within each income band and each household size."""
    return ops.segment_mix_by_demographics(_export(spark, base_dir))


def segment_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make-up of each segment by every demographic attribute."""
    return ops.segment_demographics(_export(spark, base_dir))


def income_band_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per household and Champions' share per income band."""
    return ops.income_band_kpis(_export(spark, base_dir))


def household_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide drill-down row per household."""
    l = lines(spark, base_dir)
    flags = camp.campaign_response_flags(
        table(spark, base_dir, "assignments"), table(spark, base_dir, "campaigns"), l
    )
    return ops.household_profile(_export(spark, base_dir), flags, table(spark, base_dir, "redemptions"), l)


_LATEST = """
SELECT * FROM demographics d
WHERE loaded_at = (SELECT max(loaded_at) FROM demographics e WHERE e.household_key = d.household_key)
QUALIFY row_number() OVER (PARTITION BY household_key) = 1"""

RFM_SEGMENT_EXPORT_SQL = f"""
WITH scores AS ({HOUSEHOLD_RFM_SCORES_SQL}), latest AS ({_LATEST})
SELECT s.*, {", ".join("d." + a for a in DEMOGRAPHIC_ATTRIBUTES)}
FROM scores s LEFT JOIN latest d USING (household_key)"""

_E = f"WITH export AS ({RFM_SEGMENT_EXPORT_SQL})"


def _values(bands, dimension):
    rows = ", ".join(f"('{dimension}', '{b}', {i + 1})" for i, b in enumerate(bands))
    return f"SELECT * FROM (VALUES {rows}) AS t(dimension, band, band_order)"


def _mix_sql(dimension, col, bands):
    return f"""
SELECT b.dimension, b.band, CAST(b.band_order AS INTEGER) AS band_order, s.segment,
       (SELECT count(*) FROM known k WHERE k.{col} = b.band AND k.segment = s.segment) AS households,
       {ratio_sql(f"(SELECT count(*) FROM known k WHERE k.{col} = b.band AND k.segment = s.segment)", f"(SELECT count(*) FROM known k WHERE k.{col} = b.band)")}
           AS share
FROM ({_values(bands, dimension)}) b,
     (SELECT DISTINCT segment FROM known WHERE {col} IS NOT NULL) s"""


SEGMENT_MIX_BY_DEMOGRAPHICS_SQL = f"""{_E}, known AS (SELECT * FROM export WHERE income_desc IS NOT NULL)
{_mix_sql("income", "income_desc", INCOME_BANDS)}
UNION ALL
{_mix_sql("household_size", "household_size_desc", HOUSEHOLD_SIZES)}"""

SEGMENT_DEMOGRAPHICS_SQL = f"""{_E},
long AS (
    {" UNION ALL ".join(f"SELECT segment, '{a}' AS attribute, {a} AS value FROM export WHERE {a} IS NOT NULL" for a in DEMOGRAPHIC_ATTRIBUTES)}
),
c AS (SELECT segment, attribute, value, count(*) AS households FROM long GROUP BY ALL)
SELECT *, {ratio_sql("households", "sum(households) OVER (PARTITION BY segment, attribute)")} AS share
FROM c"""

INCOME_BAND_KPIS_SQL = f"""{_E},
bands AS (SELECT band, band_order FROM ({_values(INCOME_BANDS, "income")})),
l AS (
    SELECT coalesce(b.band, 'Not known') AS band, CAST(coalesce(b.band_order, 13) AS INTEGER) AS band_order,
           e.segment, e.monetary
    FROM export e LEFT JOIN bands b ON e.income_desc = b.band
)
SELECT band, band_order, count(*) AS households, CAST(sum(monetary) AS DECIMAL(18,2)) AS revenue,
       {ratio_sql("sum(monetary)", "count(*)")} AS revenue_per_household,
       {ratio_sql("count(*) FILTER (WHERE segment = 'Champions')", "count(*)")} AS champion_share
FROM l GROUP BY band, band_order"""

HOUSEHOLD_PROFILE_SQL = f"""{_E},
pairs AS (
    SELECT household_key, campaign FROM assignments GROUP BY household_key, campaign
),
flags AS (
    SELECT p.household_key, p.campaign,
           CASE WHEN EXISTS (
               SELECT 1 FROM campaigns c JOIN basket_lines l ON l.day BETWEEN c.start_day AND c.end_day
               WHERE c.campaign = p.campaign AND l.household_key = p.household_key
           ) THEN 1 ELSE 0 END AS responded
    FROM pairs p
),
fa AS (SELECT household_key, count(*) AS a, sum(responded) AS r FROM flags GROUP BY household_key),
rd AS (SELECT household_key, count(coupon_upc) AS n FROM redemptions GROUP BY household_key),
cp AS (SELECT household_key, sum(coupon_disc) AS c FROM basket_lines GROUP BY household_key)
SELECT e.household_key, e.segment, e.rfm_score, e.monetary, e.income_desc,
       CAST(coalesce(fa.a, 0) AS BIGINT) AS campaigns_assigned,
       CAST(coalesce(fa.r, 0) AS BIGINT) AS campaigns_responded,
       CAST(coalesce(rd.n, 0) AS BIGINT) AS redemption_count,
       CAST(-coalesce(cp.c, 0) AS DECIMAL(18,2)) AS coupon_value,
       {ratio_sql("e.monetary", "e.frequency")} AS spend_per_trip
FROM export e LEFT JOIN fa USING (household_key) LEFT JOIN rd USING (household_key)
LEFT JOIN cp USING (household_key)"""


def demographic_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scored household with its current profile; NULL where it has none."""
    return ops.demographic_overlay(
        household_rfm_scores(lines(spark, base_dir)), table(spark, base_dir, "demographics")
    )


def known_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored households with a profile whose income band is present."""
    return ops.known_demographics(demographic_overlay(spark, base_dir))


def segment_mix_by_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment mix within each of the 12 ordered income bands."""
    known = ops.known_demographics(_export(spark, base_dir))
    return ops.segment_mix(known, "income", "income_desc", INCOME_BANDS)


def segment_mix_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment mix within each of the 5 ordered household sizes, over rows with an income band."""
    known = ops.known_demographics(_export(spark, base_dir))
    return ops.segment_mix(known, "household_size", "household_size_desc", HOUSEHOLD_SIZES)


_PROFILE = ", ".join(
    f"d.{c}"
    for c in ("age_desc", "marital_status_code", "income_desc", "homeowner_desc", "hh_comp_desc",
              "household_size_desc", "kid_category_desc")
)

DEMOGRAPHIC_OVERLAY_SQL = f"""
WITH scores AS ({HOUSEHOLD_RFM_SCORES_SQL}), latest AS ({_LATEST})
SELECT s.*, {_PROFILE}
FROM scores s LEFT JOIN latest d USING (household_key)"""

KNOWN_DEMOGRAPHICS_SQL = f"SELECT * FROM ({DEMOGRAPHIC_OVERLAY_SQL}) WHERE income_desc IS NOT NULL"

SEGMENT_MIX_BY_INCOME_SQL = f"""{_E}, known AS (SELECT * FROM export WHERE income_desc IS NOT NULL)
{_mix_sql("income", "income_desc", INCOME_BANDS)}"""

SEGMENT_MIX_BY_SIZE_SQL = f"""{_E}, known AS (SELECT * FROM export WHERE income_desc IS NOT NULL)
{_mix_sql("household_size", "household_size_desc", HOUSEHOLD_SIZES)}"""


def segment_mix_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The band by segment matrix: one row per income band or household size, one column per segment."""
    return ops.segment_mix_matrix(_export(spark, base_dir))


_SHARES = ", ".join(
    f"max(coalesce(share, 0)) FILTER (WHERE segment = '{name}')" for name in SEGMENT_NAMES
)
# Bands without known rows have a NULL share in the long form, segments nobody has no row.
SEGMENT_MIX_MATRIX_SQL = f"""
WITH mix AS ({SEGMENT_MIX_BY_DEMOGRAPHICS_SQL}),
wide AS (SELECT dimension, band, band_order, sum(households) AS known, {_SHARES} FROM mix GROUP BY ALL)
SELECT dimension, band, band_order,
       CASE WHEN known > 0 THEN coalesce(COLUMNS(* EXCLUDE (dimension, band, band_order, known)), 0) END
FROM wide"""
