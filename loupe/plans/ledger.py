"""Jobs over the repayment ledger: money matched to installments, statements, restated reports and roll rates.

The ledger holds one record for each account and installment, the one loaded last.  Money is
counted in whole cents.  An account's debts, one after another, and its payments, one after
another, lie along the same line of cents; a payment settles the debts that it lies beside.  One
pooled account may hold a large share of the ledger, so work along that line goes
through :mod:`loupe.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.functions.dates import utc_month
from loupe.operators import sequences as Q
from loupe.plans.incremental import LEDGER_KEYS, LEDGER_ORDER
from loupe.plans.repayments import SERIOUSLY_LATE, repayments
from loupe.session import scratch_dir
from loupe.streaming.common import keep_latest

LATE = 30
VERY_LATE = 60


def _ledger(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The last loaded record of each account and installment, with ``columns``."""
    return keep_latest(repayments(spark, data_dir).select(*LEDGER_KEYS, *LEDGER_ORDER, *columns), LEDGER_KEYS, LEDGER_ORDER)


_LEDGER_CTE = """ledger AS (
  SELECT * FROM repayments
  QUALIFY row_number() OVER (PARTITION BY account_id, installment_no ORDER BY loaded_at DESC, payment_id DESC) = 1)"""


def cents(amount: Column) -> Column:
    """An amount in whole cents; NULL below one cent, for NaN, and for what no 64-bit number of cents can hold."""
    whole = F.round(amount * 100).try_cast("bigint")
    return F.when(whole >= 1, whole)


def account_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each debt and each payment with its cents, its month, and ``upto``: the account's cents of that kind so far, in order of settling."""
    def item(debt: bool, at: str, amount: str) -> Column:
        return F.struct(F.lit(debt).alias("debt"), F.col(at).alias("at"), utc_month(F.coalesce(at, "loaded_at")).alias("month"),
                        cents(F.col(amount)).alias("cents"))

    items = _ledger(spark, data_dir, "due_date", "paid_at", "amount_due", "amount_paid") \
        .select(*LEDGER_KEYS, F.inline(F.array(item(True, "due_date", "amount_due"), item(False, "paid_at", "amount_paid")))) \
        .where("cents IS NOT NULL")
    return Q.running_sum(items, ["account_id", "debt"], [F.col("at").asc_nulls_last(), "installment_no"], "cents", "upto")


_MONEY_CTE = _LEDGER_CTE + """,
items AS (
  SELECT account_id, installment_no, true AS debt, due_date AS moment, due_date AS booked, amount_due AS amount FROM ledger
  UNION ALL SELECT account_id, installment_no, false, paid_at, coalesce(paid_at, loaded_at), amount_paid FROM ledger),
money AS (
  SELECT *, CAST(sum(cents) OVER (PARTITION BY account_id, debt ORDER BY moment NULLS LAST, installment_no) AS BIGINT) AS upto
  FROM (SELECT * EXCLUDE amount, TRY_CAST(round(amount * 100) AS BIGINT) AS cents FROM items) WHERE cents >= 1)"""


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payment settled which installment, and with how many cents, oldest first on both sides.

    Where a payment and a debt lie beside each other, one of them begins last; at that
    cent the other is the latest of its kind.
    """
    side = F.struct("installment_no", "upto")
    line = account_money(spark, data_dir).select(
        "account_id", "debt", (F.col("upto") - F.col("cents")).alias("start"),
        F.when(~F.col("debt"), side).alias("payment"), F.when(F.col("debt"), side).alias("owed"))
    return Q.carry_forward(line, ["account_id"], ["start", "debt"], ["payment", "owed"]).select(
        "account_id", F.col("payment.installment_no").alias("paid_with"), F.col("owed.installment_no").alias("settles"),
        F.when(F.col("payment").isNotNull() & F.col("owed").isNotNull(), F.least("payment.upto", "owed.upto") - F.col("start")).alias("cents")) \
        .where("cents > 0")


PAYMENT_ALLOCATION_SQL = f"""WITH {_MONEY_CTE}
SELECT p.account_id, p.installment_no AS paid_with, d.installment_no AS settles,
       least(p.upto, d.upto) - greatest(p.upto - p.cents, d.upto - d.cents) AS cents
FROM money p JOIN money d ON p.account_id = d.account_id AND p.upto > d.upto - d.cents AND d.upto > p.upto - p.cents
WHERE d.debt AND NOT p.debt
"""


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statements of every account, written as a table: opening and closing balance, due, paid, and since when in arrears."""
    money = account_money(spark, data_dir)
    amount = {name: F.coalesce(F.sum(F.when(kind, F.col("cents"))), F.lit(0)).alias(name)
              for name, kind in (("due", F.col("debt")), ("paid", ~F.col("debt")))}
    booked = money.groupBy("account_id", "month").agg(*amount.values())
    months = booked.groupBy("account_id").agg(F.min("month").alias("first"), F.max("month").alias("last")) \
        .select("account_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # An account has one row for each month, so these windows are short for every account.
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balances = months.join(booked, ["account_id", "month"], "left").fillna(0, ["due", "paid"]) \
        .withColumn("closing", F.sum(F.col("due") - F.col("paid")).over(so_far)) \
        .withColumn("cent", F.sum("paid").over(so_far))
    # What is paid so far ends within the first debt that isn't settled in full.
    debts = money.where("debt").select("account_id", (F.col("upto") - F.col("cents")).alias("cent"), F.col("at").alias("unpaid_since"))
    placed = Q.carry_forward(debts.unionByName(balances, allowMissingColumns=True), ["account_id"],
                             ["cent", F.col("month").asc_nulls_first()], ["unpaid_since"])
    path = scratch_dir(spark, "account-statements")
    placed.where("month IS NOT NULL").select(
        "account_id", "month", (F.col("closing") - F.col("due") + F.col("paid")).alias("opening"), "due", "paid", "closing",
        F.when(F.col("closing") > 0, F.col("unpaid_since")).alias("unpaid_since")).write.parquet(path)
    return spark.read.parquet(path)


ACCOUNT_STATEMENTS_SQL = f"""WITH {_MONEY_CTE},
booked AS (
  SELECT account_id, date_trunc('month', booked) AS month, coalesce(sum(cents) FILTER (WHERE debt), 0) AS due,
         coalesce(sum(cents) FILTER (WHERE NOT debt), 0) AS paid FROM money GROUP BY ALL),
months AS (
  SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM booked GROUP BY account_id),
balances AS (
  SELECT account_id, month, coalesce(due, 0) AS due, coalesce(paid, 0) AS paid,
         sum(coalesce(due, 0) - coalesce(paid, 0)) OVER so_far AS closing, sum(coalesce(paid, 0)) OVER so_far AS paid_so_far
  FROM months LEFT JOIN booked USING (account_id, month) WINDOW so_far AS (PARTITION BY account_id ORDER BY month)),
arrears AS (
  SELECT b.account_id, b.month, arg_min(d.moment, d.upto) AS unpaid_since FROM balances b JOIN money d
  ON d.account_id = b.account_id AND d.debt AND d.upto > b.paid_so_far AND date_trunc('month', d.moment) <= b.month GROUP BY ALL)
SELECT account_id, CAST(month AS DATE) AS month, CAST(closing - due + paid AS BIGINT) AS opening, CAST(due AS BIGINT) AS due,
       CAST(paid AS BIGINT) AS paid, CAST(closing AS BIGINT) AS closing, unpaid_since
FROM balances LEFT JOIN arrears USING (account_id, month)
"""


def ledger_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness by month due, as the ledger stood at the end of each month of loading.

    A record holds from the month in which it is loaded until a later month brings a
    newer one.  Records that hold over the same months are summed first; only these sums, whose
    number depends on the calendar alone, are repeated for each month.
    """
    records = repayments(spark, data_dir).select(*LEDGER_KEYS, *LEDGER_ORDER, "due_date", "days_late", "amount_paid") \
        .withColumn("loaded", utc_month(F.col("loaded_at")))
    due_month = utc_month(F.col("due_date")).alias("due_month")
    versions = keep_latest(records, [*LEDGER_KEYS, "loaded"], LEDGER_ORDER) \
        .withColumn("replaced", F.lead("loaded").over(Window.partitionBy(*LEDGER_KEYS).orderBy("loaded")))
    spans = versions.groupBy(due_month, "loaded", "replaced").agg(
        F.count(F.lit(1)).alias("installments"), F.count_if(F.col("days_late") >= LATE).alias("late"),
        F.count_if(F.col("amount_paid").isNull()).alias("unpaid"), F.sum("amount_paid").alias("paid_total"))
    # One row for each month due.
    reports = records.groupBy(due_month).agg(F.min("loaded").alias("first"), F.max("loaded").alias("newest")) \
        .withColumn("last", F.max("newest").over(Window.partitionBy()))
    known = F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("known_month")
    held = spans.join(reports.select("due_month", "last"), "due_month") \
        .withColumn("until", F.coalesce(F.add_months("replaced", -1), "last")) \
        .withColumn("known_month", F.explode(F.expr("sequence(loaded, until, interval 1 month)")))
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("installments", "late", "unpaid")]
    return reports.select("due_month", known).join(held, ["due_month", "known_month"], "left").groupBy("due_month", "known_month") \
        .agg(*counts, F.coalesce(F.sum("paid_total"), F.lit(0.0)).alias("paid_total"))


LEDGER_RESTATEMENT_SQL = f"""
WITH r AS (
  SELECT *, date_trunc('month', due_date) AS due_month, date_trunc('month', loaded_at) AS loaded FROM repayments),
months AS (SELECT unnest(generate_series(min(loaded), max(loaded), INTERVAL 1 MONTH)) AS known_month FROM r),
known AS (
  SELECT m.known_month, r.* FROM months m JOIN r ON r.loaded <= m.known_month
  QUALIFY row_number() OVER (PARTITION BY known_month, account_id, installment_no ORDER BY loaded_at DESC, payment_id DESC) = 1),
reports AS (
  SELECT due_month, known_month FROM (SELECT due_month, min(loaded) AS first FROM r GROUP BY due_month) JOIN months ON known_month >= first)
SELECT CAST(due_month AS DATE) AS due_month, CAST(known_month AS DATE) AS known_month, count(account_id) AS installments,
       count(*) FILTER (WHERE days_late >= {LATE}) AS late, count(*) FILTER (WHERE account_id IS NOT NULL AND amount_paid IS NULL) AS unpaid,
       coalesce(sum(amount_paid), 0.0) AS paid_total
FROM reports LEFT JOIN known USING (due_month, known_month) GROUP BY ALL
"""


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accounts move between stages of lateness from one month to the next, as counts and shares of the stage they leave."""
    worst = F.max("days_late")
    stage = F.when(worst.isNull(), "unknown").when(worst < LATE, "current").when(worst < VERY_LATE, str(LATE)) \
        .when(worst < SERIOUSLY_LATE, str(VERY_LATE)).otherwise(str(SERIOUSLY_LATE))
    stages = _ledger(spark, data_dir, "due_date", "days_late") \
        .groupBy("account_id", utc_month(F.col("due_date")).alias("month")).agg(stage.alias("stage"))
    following = Window.partitionBy("account_id").orderBy("month")
    next_stage = F.when(F.lead("month").over(following) == F.add_months("month", 1), F.lead("stage").over(following)).otherwise("none")
    moves = stages.withColumn("next_stage", next_stage).groupBy("month", "stage", "next_stage").agg(F.count(F.lit(1)).alias("accounts"))
    # One row for each month and move by now.
    return moves.withColumn("last", F.max("month").over(Window.partitionBy())).where("month < last") \
        .select("month", "stage", "next_stage", "accounts",
                (F.col("accounts") / F.sum("accounts").over(Window.partitionBy("month", "stage"))).alias("share"))


ROLL_RATES_SQL = f"""WITH {_LEDGER_CTE},
worst AS (SELECT account_id, date_trunc('month', due_date) AS month, max(days_late) AS days FROM ledger GROUP BY ALL),
stages AS (
  SELECT account_id, month, CASE WHEN days IS NULL THEN 'unknown' WHEN days < {LATE} THEN 'current' WHEN days < {VERY_LATE} THEN '{LATE}'
                                 WHEN days < {SERIOUSLY_LATE} THEN '{VERY_LATE}' ELSE '{SERIOUSLY_LATE}' END AS stage FROM worst),
moves AS (
  SELECT s.month, s.stage, coalesce(n.stage, 'none') AS next_stage, count(*) AS accounts
  FROM stages s LEFT JOIN stages n ON n.account_id = s.account_id AND n.month = s.month + INTERVAL 1 MONTH
  WHERE s.month < (SELECT max(month) FROM stages) GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, stage, next_stage, accounts, accounts / sum(accounts) OVER (PARTITION BY month, stage) AS share FROM moves
"""
