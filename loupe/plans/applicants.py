"""Cleaning, profiling and sampling jobs over the applicant book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.dates import utc_month
from loupe.operators import cleaning as CL
from loupe.operators import sampling as S
from loupe.operators import sequences as Q
from loupe.session import checkpoint, read_table, scratch_dir
from loupe.sources.sql_text import WS_SQL

#: The applicant feature columns, in the order of the intake file header.
FEATURES = ["util_ratio", "age_years", "past_due_30", "debt_ratio", "income_stated",
            "open_accounts", "past_due_90", "mortgages", "past_due_60", "dependents"]

SEED = 1337


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def fill_missing(spark: SparkSession, data_dir: str, column: str = "dependents", default: int = 0) -> DataFrame:
    """Missing dependents filled with a default of 0."""
    df = applicants(spark, data_dir)
    return df.select("applicant_id", CL.fill_missing(F.col(column), default).cast(df.schema[column].dataType)
                     .alias(column))


DEPENDENTS_FILLED_SQL = "SELECT applicant_id, coalesce(dependents, 0) AS dependents FROM applicants"


def fallback_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified income, else stated income, else missing."""
    return applicants(spark, data_dir).select(
        "applicant_id", CL.fallback(F.col("income_verified"), F.col("income_stated")).alias("income"))


INCOME_FALLBACK_SQL = "SELECT applicant_id, coalesce(income_verified, income_stated) AS income FROM applicants"


def _plausible_age(c):
    return (c >= 18) & (c <= 120)


def null_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages outside 18..120 blanked out; rows kept."""
    return applicants(spark, data_dir).select(
        "applicant_id", CL.null_invalid(F.col("age_years"), _plausible_age).alias("age_years"))


PLAUSIBLE_AGE_SQL = """
SELECT applicant_id, CASE WHEN age_years BETWEEN 18 AND 120 THEN age_years END AS age_years FROM applicants
"""


def derive_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly debt = debt ratio x stated income where both are present."""
    return applicants(spark, data_dir).select(
        "applicant_id",
        CL.derive_if_present(lambda r, i: r * i, F.col("debt_ratio"), F.col("income_stated")).alias("monthly_debt"))


MONTHLY_DEBT_SQL = "SELECT applicant_id, debt_ratio * income_stated AS monthly_debt FROM applicants"


def clean_applicants(df: DataFrame) -> DataFrame:
    """All cleaning rules in one projection (income fallback, plausibility, fill, derivation)."""
    income = CL.fallback(F.col("income_verified"), F.col("income_stated"))
    util = CL.null_invalid(F.col("util_ratio"), lambda c: (c >= 0) & ~F.isnan(c))
    monthly = CL.derive_if_present(lambda r, i: F.when(i > 0, r * i), F.col("debt_ratio"), income)
    return df.select("applicant_id", income.alias("income"),
                     CL.null_invalid(F.col("age_years"), _plausible_age).alias("age_years"),
                     util.alias("util_ratio"),
                     CL.fill_missing(F.col("dependents"), 0).cast("int").alias("dependents"),
                     monthly.alias("monthly_debt"))


def applicant_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned applicant features, written as a table."""
    path = scratch_dir(spark, "applicants-clean")
    clean_applicants(applicants(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


CLEANED_APPLICANTS_SQL = """
SELECT applicant_id,
       coalesce(income_verified, income_stated) AS income,
       CASE WHEN age_years BETWEEN 18 AND 120 THEN age_years END AS age_years,
       CASE WHEN util_ratio >= 0 AND NOT isnan(util_ratio) THEN util_ratio END AS util_ratio,
       coalesce(dependents, 0) AS dependents,
       CASE WHEN coalesce(income_verified, income_stated) > 0
            THEN debt_ratio * coalesce(income_verified, income_stated) END AS monthly_debt
FROM applicants
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and blank counts of every applicant column."""
    return CL.missing_profile(applicants(spark, data_dir))


def _profile_sql() -> str:
    cols = [("applicant_id", "x"), ("branch_id", "x"), ("applied_at", "x"), ("delinquent", "x"),
            ("util_ratio", "d"), ("age_years", "x"), ("past_due_30", "x"), ("debt_ratio", "d"),
            ("income_stated", "d"), ("income_verified", "d"), ("open_accounts", "x"), ("past_due_90", "x"),
            ("mortgages", "x"), ("past_due_60", "x"), ("dependents", "x"), ("officer_note", "s")]
    parts = []
    for name, kind in cols:
        nans = f"count(*) FILTER (WHERE isnan({name}))" if kind == "d" else "0"
        blanks = f"count(*) FILTER (WHERE trim({name}, {WS_SQL}) = '')" if kind == "s" else "0"
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
                     f"CAST({nans} AS BIGINT) AS nans, CAST({blanks} AS BIGINT) AS blanks FROM applicants")
    return "\nUNION ALL\n".join(parts)


APPLICANT_MISSING_PROFILE_SQL = _profile_sql()


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present count, minimum and maximum of each applicant feature."""
    return CL.feature_ranges(applicants(spark, data_dir), FEATURES)


APPLICANT_FEATURE_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count(v) AS present, min(v) AS min_value, max(v) AS max_value "
    f"FROM (SELECT CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN CAST({f} AS DOUBLE) END AS v FROM applicants)"
    for f in FEATURES)


def threshold_split(spark: SparkSession, data_dir: str, feature: str = "util_ratio",
                    threshold: float = 1.0) -> DataFrame:
    """Side of one tree split for every applicant: values below the threshold go left."""
    value = CL.to_feature(F.col(feature))
    return applicants(spark, data_dir).select(
        "applicant_id", value.alias("value"),
        F.when(value < F.lit(float(threshold)), "left").otherwise("right").alias("side"))


UTIL_RATIO_SPLIT_SQL = """
SELECT applicant_id, coalesce(CAST(util_ratio AS DOUBLE), -1.0) AS value,
       CASE WHEN coalesce(CAST(util_ratio AS DOUBLE), -1.0) < 1.0 THEN 'left' ELSE 'right' END AS side
FROM applicants
"""


def bernoulli_sample(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = SEED) -> DataFrame:
    """Reproducible 1% Bernoulli sample of applicants, all columns."""
    return S.bernoulli_sample(applicants(spark, data_dir), rate, seed, "applicant_id")


def _md5_uniform_sql(seed: int, tag: str, key: str) -> str:
    return (f"(('0x' || substr(md5('{seed}:{tag}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT "
            f"/ 4503599627370496.0)")


APPLICANT_SAMPLE_SQL = f"SELECT * FROM applicants WHERE {_md5_uniform_sql(SEED, 'row', 'applicant_id')} < 0.01"


def labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return applicants(spark, data_dir).where(F.col("delinquent").isNotNull())


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """About 80/20 train/test parts of labelled applicants, decided by seed and id."""
    return S.split_parts(labelled_applicants(spark, data_dir), 0.8, seed, "applicant_id").select("applicant_id", "part")


APPLICANT_SPLIT_SQL = f"""
SELECT applicant_id, CASE WHEN {_md5_uniform_sql(SEED, 'split', 'applicant_id')} < 0.8 THEN 'train' ELSE 'test' END
       AS part
FROM applicants WHERE delinquent IS NOT NULL
"""

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1/25/50/75/99% quantiles of each applicant feature."""
    return CL.approx_quantiles(applicants(spark, data_dir), FEATURES, QUANTILES)

#: Calendar year whose applicants later months are compared with.
BASELINE_YEAR = 2021


def feature_drift(spark: SparkSession, data_dir: str, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """How far each feature's distribution in a month lies from the baseline year's (Kolmogorov-Smirnov distance).

    Rows are counted by value first.  Between two values of a month only the baseline's share
    moves, and in one direction, so the distance shows at a month's own values: there, and just below.
    """
    book = applicants(spark, data_dir).select(utc_month(F.col("applied_at")).alias("month"),
                                              *[F.col(f).cast("double").alias(f) for f in FEATURES]) \
        .where(F.year("month") >= baseline_year)
    # The baseline is one period of its own, without a month.
    period = F.when(F.year("month") > baseline_year, F.col("month"))
    values = book.select(period.alias("month"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.nanvl(f, F.lit(None)).alias("value")) for f in FEATURES])).alias("v")) \
        .select("month", "v.*")
    counts = checkpoint(values.groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("rows")))
    sizes = counts.groupBy("feature", "month").agg(
        F.sum("rows").alias("applicants"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("present"))
    present = counts.where("value IS NOT NULL")
    by_value = present.groupBy("feature", "value").agg(
        F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("rows"))), F.lit(0)).alias("base_rows"))
    base = Q.running_sum(by_value, ["feature"], ["value"], "base_rows", "base_upto")
    months = Q.running_sum(present.where("month IS NOT NULL"), ["feature", "month"], ["value"], "rows", "upto")
    base_size = sizes.where("month IS NULL").select("feature", F.col("present").alias("base_present"))
    monthly = sizes.where("month IS NOT NULL").join(base_size, "feature", "left")
    at = F.abs(F.col("upto") / F.col("present") - F.col("base_upto") / F.col("base_present"))
    below = F.abs((F.col("upto") - F.col("rows")) / F.col("present")
                  - (F.col("base_upto") - F.col("base_rows")) / F.col("base_present"))
    distances = months.join(base, ["feature", "value"]).join(monthly.where("present > 0 AND base_present > 0"), ["feature", "month"]) \
        .groupBy("feature", "month").agg(F.max(F.greatest(at, below)).alias("distance"))
    return monthly.join(distances, ["feature", "month"], "left").select(
        "feature", "month", "applicants", ((F.col("applicants") - F.col("present")) / F.col("applicants")).alias("missing_share"), "distance")


FEATURE_DRIFT_SQL = f"""
WITH v AS (
  SELECT name AS feature, CASE WHEN year(applied_at) > {BASELINE_YEAR} THEN CAST(date_trunc('month', applied_at) AS DATE) END AS month,
         CASE WHEN NOT isnan(v) THEN v END AS v
  FROM (SELECT applied_at, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)} FROM applicants
        WHERE year(applied_at) >= {BASELINE_YEAR}) UNPIVOT INCLUDE NULLS (v FOR name IN ({", ".join(FEATURES)}))),
points AS (SELECT DISTINCT feature, v AS x FROM v WHERE v IS NOT NULL),
shares AS (
  SELECT p.feature, p.x, v.month, count(*) FILTER (WHERE v.v <= p.x) / count(*) AS share
  FROM points p JOIN v ON v.feature = p.feature AND v.v IS NOT NULL GROUP BY ALL),
distances AS (
  SELECT m.feature, m.month, max(abs(m.share - b.share)) AS distance
  FROM shares m JOIN shares b ON b.feature = m.feature AND b.x = m.x AND b.month IS NULL WHERE m.month IS NOT NULL GROUP BY ALL)
SELECT v.feature, v.month, count(*) AS applicants, 1 - count(v.v) / count(*) AS missing_share, any_value(d.distance) AS distance
FROM v LEFT JOIN distances d ON d.feature = v.feature AND d.month = v.month WHERE v.month IS NOT NULL GROUP BY v.feature, v.month
"""
