"""Streaming jobs over the repayment feed: running totals and late-payment alerts.

Records may arrive in any order and however late.  The ids of counted payments
stay in the state store, so a re-delivered record is never counted twice.
Running totals are a stateful aggregation per account in update mode; each
micro-batch writes only its updated accounts, and readers keep the newest row per
account.  Given a ``state_dir``, a job
continues from what an earlier call left there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.session import scratch_dir
from loupe.streaming.common import keep_latest, read_batches, read_stream, run_to_end, write_batch


def distinct_feed(records: DataFrame) -> DataFrame:
    """Each payment once, whenever its copies arrive."""
    return records.dropDuplicates(["payment_id"])


def run_totals(records: DataFrame, run: str) -> None:
    totals = (distinct_feed(records).groupBy("account_id")
              .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                   F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("paid_total"),
                   F.count(F.when(F.col("days_late") > 0, 1)).cast("bigint").alias("late_records"),
                   F.max("loaded_at").alias("last_loaded_at")))
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, f"{run}/totals", batch_id) and None),
               f"{run}/checkpoint")


TOTALS = "account_id bigint, records bigint, paid_total double, late_records bigint, last_loaded_at timestamp"


def totals_table(spark: SparkSession, run: str) -> DataFrame:
    """Each account's totals as its newest micro-batch left them."""
    return keep_latest(read_batches(spark, f"{run}/totals", TOTALS), ["account_id"], ["batch"]).drop("batch")


def stream_repayment_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running paid totals per account, each payment_id counted once."""
    run = state_dir or scratch_dir(spark, "stream-totals")
    run_totals(read_stream(spark, data_dir, "repayments"), run)
    return totals_table(spark, run)


ALERTS = "account_id bigint, payment_id bigint, installment_no bigint, days_late int, loaded_at timestamp"


def run_alerts(records: DataFrame, run: str, min_days: int = 90) -> None:
    """Write each account's first late record, once.

    A batch adds an alert where the account has none yet, or replaces it where
    an earlier record arrives after a later one.
    """
    feed_order = F.struct("loaded_at", "payment_id")

    def emit(batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy("account_id")
                 .agg(F.min(F.struct("loaded_at", "payment_id", "installment_no", "days_late")).alias("_r"))
                 .select("account_id", "_r.payment_id", "_r.installment_no", "_r.days_late", "_r.loaded_at"))
        raised = read_batches(batch.sparkSession, f"{run}/alerts", ALERTS, before=batch_id) \
            .groupBy("account_id").agg(F.min(feed_order).alias("_raised"))
        new = first.join(raised, "account_id", "left").where(F.col("_raised").isNull() | (feed_order < F.col("_raised")))
        write_batch(new.drop("_raised"), f"{run}/alerts", batch_id)

    late = records.where(F.col("days_late") >= min_days)
    run_to_end(late.writeStream.foreachBatch(emit), f"{run}/checkpoint")


def alerts_table(spark: SparkSession, run: str) -> DataFrame:
    """Each account's alert: of replaced ones the newest."""
    return keep_latest(read_batches(spark, f"{run}/alerts", ALERTS), ["account_id"], ["batch"]).drop("batch")


def stream_late_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One alert per account: its first record 90 or more days late in feed order."""
    run = state_dir or scratch_dir(spark, "stream-alerts")
    run_alerts(read_stream(spark, data_dir, "repayments"), run)
    return alerts_table(spark, run)


ACCOUNT_RUNNING_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT ON (payment_id) * FROM repayments)
SELECT account_id, count(*) AS records, coalesce(sum(amount_paid), 0.0) AS paid_total,
       count(*) FILTER (WHERE days_late > 0) AS late_records, max(loaded_at) AS last_loaded_at
FROM r GROUP BY account_id
"""

FIRST_SERIOUS_LATE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ON (payment_id) * FROM repayments WHERE days_late >= 90)
SELECT account_id, arg_min(payment_id, (loaded_at, payment_id)) AS payment_id,
       arg_min(installment_no, (loaded_at, payment_id)) AS installment_no,
       arg_min(days_late, (loaded_at, payment_id)) AS days_late, min(loaded_at) AS loaded_at
FROM r GROUP BY account_id
"""
