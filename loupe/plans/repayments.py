"""Jobs over the repayment ledger feed: de-duplication, per-account profiles and sequences.

A repayment feed re-delivers records (identical rows sharing a payment_id)
and one pooled servicing account can hold a large share of all rows.  Per-key
aggregations therefore rely on partial (map-side) aggregation, and per-key
ordered work goes through :mod:`loupe.operators.sequences`, which spreads a
hot account over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.functions.cells import trim_space
from loupe.functions.dates import utc_month
from loupe.operators import sequences as Q
from loupe.session import read_table, scratch_dir

#: Sequence order of an account's repayments.
SEQUENCE_ORDER = ["due_date", "payment_id"]
SEQ_COLUMNS = ["account_id", "position", "payment_id", "days_late"]

REPAYMENT_COLUMNS = ["payment_id", "account_id", "installment_no", "due_date", "paid_at", "amount_due",
                     "amount_paid", "days_late", "rate_factor", "channel", "loaded_at"]


def repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repayments")


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per payment_id (re-delivered copies are identical, so any copy will do).

    With ``columns`` naming only fixed-width columns the de-duplication runs
    as a hash aggregation (no sort); text columns force a sort-based one.
    """
    if columns is None:
        return df.dropDuplicates(["payment_id"])
    rest = [c for c in columns if c != "payment_id"]
    return df.groupBy("payment_id").agg(*[F.first(c).alias(c) for c in rest])


def repayment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayments with each payment_id once, written as a table."""
    path = scratch_dir(spark, "repayments-dedup")
    distinct_records(repayments(spark, data_dir)).select(*REPAYMENT_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


REPAYMENTS_DEDUP_SQL = "SELECT DISTINCT ON (payment_id) * FROM repayments"


def normalise_channel(c):
    return F.lower(trim_space(c))


PROFILE_COLUMNS = ["payment_id", "account_id", "installment_no", "due_date", "amount_due", "amount_paid",
                   "days_late", "rate_factor"]


def repayment_profile(feed: DataFrame) -> DataFrame:
    """One row per account summarising its records, each payment_id counted once.

    Numbers come from de-duplicated fixed-width columns (hash aggregation);
    the channel set is collected from the raw rows, where repeated copies
    cannot change a set, and joined on the one-row-per-account side.
    """
    records = distinct_records(feed, PROFILE_COLUMNS)
    numbers = (records.groupBy("account_id")
               .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                    F.countDistinct("installment_no").cast("bigint").alias("installments"),
                    F.count(F.when(F.col("days_late") > 0, 1)).cast("bigint").alias("late_records"),
                    F.max("days_late").alias("max_days_late"),
                    F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("paid_total"),
                    F.sum("amount_due").alias("due_total"),
                    F.coalesce(F.product("rate_factor"), F.lit(1.0)).alias("growth"),
                    F.min("due_date").alias("first_due"), F.max("due_date").alias("last_due")))
    channels = feed.groupBy("account_id").agg(
        F.array_sort(F.collect_set(normalise_channel(F.col("channel")))).alias("channels"))
    return numbers.join(channels, "account_id")


def account_repayment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, lateness, totals, growth and channels per account."""
    return repayment_profile(repayments(spark, data_dir))


ACCOUNT_PROFILE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (payment_id) * FROM repayments)
SELECT account_id, count(*) AS records, count(DISTINCT installment_no) AS installments,
       count(*) FILTER (WHERE days_late > 0) AS late_records, max(days_late) AS max_days_late,
       coalesce(sum(amount_paid), 0.0) AS paid_total, sum(amount_due) AS due_total,
       coalesce(product(rate_factor), 1.0) AS growth, min(due_date) AS first_due, max(due_date) AS last_due,
       coalesce(list_sort(list(DISTINCT lower(trim(channel, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))))
                          FILTER (WHERE channel IS NOT NULL)), []) AS channels
FROM r GROUP BY account_id
"""


def late_runs(records: DataFrame, late_days: int = 30) -> DataFrame:
    """Longest run of consecutive records more than ``late_days`` late, per account.

    Gaps and islands: within a key, consecutive flagged rows share
    ``position - flagged_so_far``; each island is one run.
    """
    flag = F.col("days_late") > late_days
    ranked = Q.running_count(records, ["account_id"], SEQUENCE_ORDER, flag, "_late_so_far")
    flagged = ranked.where(F.coalesce(flag, F.lit(False)))
    runs = (flagged.groupBy("account_id", (F.col("position") - F.col("_late_so_far")).alias("_run"))
            .agg(F.count(F.lit(1)).alias("_len"), F.min("position").alias("_start_pos"),
                 F.min_by("due_date", "position").alias("_start")))
    best = (runs.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.max(F.struct(F.col("_len"), (-F.col("_start_pos")).alias("_neg"), F.col("_start"))).alias("_best")))
    counts = records.groupBy("account_id").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    return (counts.join(best, "account_id", "left")
            .select("account_id", "records", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
                    F.coalesce(F.col("_best._len"), F.lit(0)).cast("bigint").alias("longest_run"),
                    F.col("_best._start").alias("longest_run_start")))


def late_payment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's longest run of consecutive seriously late (over 30 days) repayments."""
    feed = repayments(spark, data_dir)
    return late_runs(distinct_records(feed, ["payment_id", "account_id", "due_date", "days_late"]))


LATE_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (payment_id) * FROM repayments),
p AS (SELECT account_id, due_date, days_late > 30 AS late,
             row_number() OVER (PARTITION BY account_id ORDER BY due_date, payment_id) AS pos,
             sum(CASE WHEN days_late > 30 THEN 1 ELSE 0 END)
               OVER (PARTITION BY account_id ORDER BY due_date, payment_id ROWS UNBOUNDED PRECEDING) AS so_far
      FROM r),
runs AS (SELECT account_id, pos - so_far AS run, count(*) AS len, min(pos) AS start_pos,
                arg_min(due_date, pos) AS start FROM p WHERE late GROUP BY ALL),
best AS (SELECT account_id, count(*) AS runs, arg_max(len, (len, -start_pos)) AS longest_run,
                arg_max(start, (len, -start_pos)) AS longest_run_start FROM runs GROUP BY ALL),
cnt AS (SELECT account_id, count(*) AS records FROM r GROUP BY ALL)
SELECT c.account_id, c.records, coalesce(b.runs, 0) AS runs, coalesce(b.longest_run, 0) AS longest_run,
       b.longest_run_start
FROM cnt c LEFT JOIN best b USING (account_id)
"""


# ---------------------------------------------------------------------------
# Sequence operators: each account's rows ordered by (due_date, payment_id).
# ---------------------------------------------------------------------------

def _seq_rows(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """The feed with the columns that order a sequence and the ``measures`` a job needs (days late unless given)."""
    return repayments(spark, data_dir).select("account_id", "payment_id", "due_date", *(measures or ["days_late"]))


def all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant_id and every account_id, once each."""
    apps = read_table(spark, data_dir, "applicants").select(F.col("applicant_id").alias("account_id"))
    accts = repayments(spark, data_dir).select("account_id")
    return apps.union(accts).distinct()


def skip_first(seq: DataFrame, n: int) -> DataFrame:
    positioned = Q.with_positions(seq, ["account_id"], SEQUENCE_ORDER)
    return positioned.where(F.col("position") > n).select(
        "account_id", (F.col("position") - max(n, 0)).cast("int").alias("position"), "payment_id", "days_late")


def seq_skip(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Drop each account's first n repayment rows (a grace period)."""
    return skip_first(_seq_rows(spark, data_dir), n)


def _seq_sql(body: str) -> str:
    return ("WITH p AS (SELECT account_id, payment_id, days_late, installment_no, rate_factor, amount_due, "
            "amount_paid, row_number() OVER (PARTITION BY account_id ORDER BY due_date, payment_id) AS pos, "
            "count(*) OVER (PARTITION BY account_id) AS len FROM repayments) " + body)


SEQ_SKIP_SQL = _seq_sql("SELECT account_id, CAST(pos - 3 AS INTEGER) AS position, payment_id, days_late "
                        "FROM p WHERE pos > 3")


def skip_while_on_time(seq: DataFrame) -> DataFrame:
    not_on_time = F.col("days_late").isNull() | (F.col("days_late") != 0)
    ranked = Q.running_count(seq, ["account_id"], SEQUENCE_ORDER, not_on_time, "_seen", first="_first")
    return ranked.where(F.col("_seen") >= 1).select(
        "account_id", (F.col("position") - F.col("_first") + 1).cast("int").alias("position"),
        "payment_id", "days_late")


def seq_skip_while(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each account's leading run of on-time repayments."""
    return skip_while_on_time(_seq_rows(spark, data_dir))


SEQ_SKIP_WHILE_SQL = _seq_sql("""
, f AS (SELECT *, min(CASE WHEN days_late IS NULL OR days_late <> 0 THEN pos END)
                    OVER (PARTITION BY account_id) AS first_bad FROM p)
SELECT account_id, CAST(pos - first_bad + 1 AS INTEGER) AS position, payment_id, days_late
FROM f WHERE pos >= first_bad""")


def seq_drop_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each account's most recent repayment row."""
    positioned = Q.with_positions(_seq_rows(spark, data_dir), ["account_id"], SEQUENCE_ORDER)
    return positioned.where(F.col("position") < F.col("length")).select(
        "account_id", F.col("position").cast("int").alias("position"), "payment_id", "days_late")


SEQ_DROP_LAST_SQL = _seq_sql("SELECT account_id, CAST(pos AS INTEGER) AS position, payment_id, days_late "
                             "FROM p WHERE pos < len")


def seq_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's repayments newest first."""
    positioned = Q.with_positions(_seq_rows(spark, data_dir), ["account_id"], SEQUENCE_ORDER)
    return positioned.select("account_id", (F.col("length") - F.col("position") + 1).cast("int").alias("position"),
                             "payment_id", "days_late")


SEQ_REVERSE_SQL = _seq_sql("SELECT account_id, CAST(len - pos + 1 AS INTEGER) AS position, payment_id, days_late "
                           "FROM p")


def _empty_key_rows(keys: DataFrame, counts: DataFrame, position: int = 1) -> DataFrame:
    return (keys.join(counts, "account_id", "left_anti")
            .select("account_id", F.lit(position).cast("int").alias("position"),
                    F.lit(None).cast("bigint").alias("payment_id"), F.lit(0).cast("int").alias("days_late")))


def seq_replace_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite days late with 0 on each account's first installment; empty keys gain one row."""
    seq = _seq_rows(spark, data_dir)
    positioned = Q.with_positions(seq, ["account_id"], SEQUENCE_ORDER)
    rows = positioned.select("account_id", F.col("position").cast("int").alias("position"), "payment_id",
                             F.when(F.col("position") == 1, F.lit(0)).otherwise(F.col("days_late"))
                             .cast("int").alias("days_late"))
    counts = seq.select("account_id").distinct()
    return rows.unionByName(_empty_key_rows(all_keys(spark, data_dir), counts))


_KEYS_SQL = "keys AS (SELECT applicant_id AS account_id FROM applicants UNION SELECT account_id FROM repayments)"

SEQ_REPLACE_FIRST_SQL = _seq_sql(f""", {_KEYS_SQL}
SELECT account_id, CAST(pos AS INTEGER) AS position, payment_id,
       CAST(CASE WHEN pos = 1 THEN 0 ELSE days_late END AS INTEGER) AS days_late FROM p
UNION ALL
SELECT account_id, 1, NULL, 0 FROM keys WHERE account_id NOT IN (SELECT account_id FROM repayments)""")


def seq_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a closing record (payment_id NULL, days_late 0) to every key's sequence."""
    seq = _seq_rows(spark, data_dir)
    positioned = Q.with_positions(seq, ["account_id"], SEQUENCE_ORDER)
    rows = positioned.select("account_id", F.col("position").cast("int").alias("position"), "payment_id",
                             F.col("days_late").cast("int"))
    counts = seq.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    closing = (all_keys(spark, data_dir).join(counts, "account_id", "left")
               .select("account_id", (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("position"),
                       F.lit(None).cast("bigint").alias("payment_id"), F.lit(0).cast("int").alias("days_late")))
    return rows.unionByName(closing)


SEQ_APPEND_SQL = _seq_sql(f""", {_KEYS_SQL},
cnt AS (SELECT account_id, count(*) AS n FROM repayments GROUP BY ALL)
SELECT account_id, CAST(pos AS INTEGER) AS position, payment_id, days_late FROM p
UNION ALL
SELECT k.account_id, CAST(coalesce(c.n, 0) + 1 AS INTEGER), NULL, 0 FROM keys k LEFT JOIN cnt c USING (account_id)""")


def _per_key(spark: SparkSession, data_dir: str, agg, name: str, default) -> DataFrame:
    """One aggregate per key over every applicant and every account.

    Applicant ids are unique, so a full outer join of them with the
    per-account aggregate yields each key once without a separate distinct.
    """
    per = repayments(spark, data_dir).groupBy("account_id").agg(agg.alias("_v"))
    apps = read_table(spark, data_dir, "applicants").select(F.col("applicant_id").alias("account_id"))
    return (apps.join(per, "account_id", "full_outer")
            .select("account_id", F.coalesce(F.col("_v"), F.lit(default)).alias(name)))


def seq_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment rows per key, 0 for applicants without any."""
    out = _per_key(spark, data_dir, F.count(F.lit(1)), "rows", 0)
    return out.select("account_id", F.col("rows").cast("bigint"))


SEQ_LENGTH_SQL = f"""WITH {_KEYS_SQL}
SELECT k.account_id, count(r.account_id) AS rows FROM keys k LEFT JOIN repayments r USING (account_id) GROUP BY ALL"""


def seq_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total days late per key as a 64-bit integer."""
    out = _per_key(spark, data_dir, F.sum(F.col("days_late").cast("bigint")), "total_days_late", 0)
    return out.select("account_id", F.col("total_days_late").cast("bigint"))


SEQ_SUM_SQL = f"""WITH {_KEYS_SQL}
SELECT k.account_id, CAST(coalesce(sum(r.days_late), 0) AS BIGINT) AS total_days_late
FROM keys k LEFT JOIN repayments r USING (account_id) GROUP BY ALL"""


def seq_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded accrual factor per key (1.0 when none)."""
    return _per_key(spark, data_dir, Q.product_of("rate_factor"), "growth", 1.0)


SEQ_PRODUCT_SQL = f"""WITH {_KEYS_SQL}
SELECT k.account_id, coalesce(product(r.rate_factor), 1.0) AS growth
FROM keys k LEFT JOIN repayments r USING (account_id) GROUP BY ALL"""


def seq_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance recurrence b <- b * rate + due - paid from both ends of each key's sequence."""
    seq = _seq_rows(spark, data_dir, "rate_factor", "amount_due", "amount_paid")
    folds = Q.affine_folds(seq, ["account_id"], SEQUENCE_ORDER,
                           F.coalesce(F.col("rate_factor"), F.lit(1.0)),
                           F.col("amount_due") - F.coalesce(F.col("amount_paid"), F.lit(0.0)))
    return (all_keys(spark, data_dir).join(folds, "account_id", "left")
            .select("account_id", F.coalesce("fold_left", F.lit(0.0)).alias("balance_left"),
                    F.coalesce("fold_right", F.lit(0.0)).alias("balance_right")))


SEQ_FOLD_SQL = _seq_sql(f""", {_KEYS_SQL},
steps AS (SELECT account_id, list(struct_pack(r := coalesce(rate_factor, 1.0),
                                              c := amount_due - coalesce(amount_paid, 0.0)) ORDER BY pos) AS s
          FROM p GROUP BY account_id),
folded AS (SELECT account_id,
             list_reduce(s, lambda b, x: struct_pack(r := 0.0, c := b.c * x.r + x.c), struct_pack(r := 0.0, c := 0.0)).c
               AS balance_left,
             list_reduce(list_reverse(s), lambda b, x: struct_pack(r := 0.0, c := b.c * x.r + x.c),
                         struct_pack(r := 0.0, c := 0.0)).c AS balance_right
           FROM steps)
SELECT k.account_id, coalesce(f.balance_left, 0.0) AS balance_left, coalesce(f.balance_right, 0.0) AS balance_right
FROM keys k LEFT JOIN folded f USING (account_id)""")


def seq_is_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether installment numbers strictly increase along each key's due-date order."""
    seq = _seq_rows(spark, data_dir, "installment_no")
    bad = Q.adjacent_violations(seq, ["account_id"], SEQUENCE_ORDER, "installment_no", lambda a, b: a < b)
    return (all_keys(spark, data_dir).join(bad, "account_id", "left")
            .select("account_id", (F.coalesce("violations", F.lit(0)) == 0).alias("ordered")))


SEQ_IS_ORDERED_SQL = _seq_sql(f""", {_KEYS_SQL},
pairs AS (SELECT account_id, installment_no AS cur,
                 lag(installment_no) OVER (PARTITION BY account_id ORDER BY pos) AS prev, pos FROM p),
bad AS (SELECT account_id, count(*) FILTER (WHERE pos > 1 AND NOT coalesce(prev < cur, false)) AS v
        FROM pairs GROUP BY ALL)
SELECT k.account_id, coalesce(b.v, 0) = 0 AS ordered FROM keys k LEFT JOIN bad b USING (account_id)""")


def approx_distinct_accounts(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Exact record count and HyperLogLog++ distinct-account estimate per UTC month of loading."""
    return (repayments(spark, data_dir).groupBy(utc_month(F.col("loaded_at")).alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.approx_count_distinct("account_id", rsd).cast("double").alias("distinct_accounts")))


#: Days late from which an account counts as seriously delinquent.
SERIOUSLY_LATE = 90


def vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the accounts starting in one month that have turned seriously delinquent by each month since.

    Repeated deliveries change no minimum or maximum, so one aggregation by account does.
    """
    def month(ts):
        day = utc_month(ts)
        return F.year(day) * 12 + F.month(day)

    late = F.when(F.col("days_late") >= SERIOUSLY_LATE, F.col("due_date"))
    accounts = repayments(spark, data_dir).groupBy("account_id").agg(
        F.min("due_date").alias("first"), F.max("due_date").alias("last"), F.min(late).alias("bad")) \
        .where("first IS NOT NULL") \
        .select(utc_month(F.col("first")).alias("cohort"), (month(F.col("last")) - month(F.col("first"))).alias("last_age"),
                (month(F.col("bad")) - month(F.col("first"))).alias("age"))
    sizes = accounts.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts"), F.max("last_age").alias("last_age"))
    turned = accounts.where("age IS NOT NULL").groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("turned"))
    # A cohort has one row for each month of its life, so its running total is a short window.
    so_far = Window.partitionBy("cohort").orderBy("age")
    return sizes.select("cohort", "accounts", F.explode(F.sequence(F.lit(0), "last_age")).alias("age")) \
        .join(turned, ["cohort", "age"], "left") \
        .withColumn("newly_bad", F.coalesce("turned", F.lit(0).cast("bigint"))) \
        .withColumn("bad_to_date", F.sum("newly_bad").over(so_far)) \
        .select("cohort", "age", "accounts", "newly_bad", "bad_to_date", (F.col("bad_to_date") / F.col("accounts")).alias("share"))


VINTAGE_CURVES_SQL = f"""
WITH r AS (SELECT account_id, date_trunc('month', due_date) AS month, days_late FROM repayments WHERE due_date IS NOT NULL),
a AS (SELECT account_id, min(month) AS cohort, max(month) AS last, min(month) FILTER (WHERE days_late >= {SERIOUSLY_LATE}) AS bad
      FROM r GROUP BY account_id),
ages AS (SELECT cohort, count(*) AS accounts, unnest(range(max(date_diff('month', cohort, last)) + 1)) AS age FROM a GROUP BY cohort)
SELECT CAST(g.cohort AS DATE) AS cohort, CAST(g.age AS INTEGER) AS age, g.accounts,
       (SELECT count(*) FROM a WHERE a.cohort = g.cohort AND date_diff('month', a.cohort, a.bad) = g.age) AS newly_bad,
       (SELECT count(*) FROM a WHERE a.cohort = g.cohort AND date_diff('month', a.cohort, a.bad) <= g.age) AS bad_to_date,
       (SELECT count(*) FROM a WHERE a.cohort = g.cohort AND date_diff('month', a.cohort, a.bad) <= g.age) / g.accounts AS share
FROM ages g
"""
