"""Jobs that train isolation forests and score with the trained model."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.costs import default_height
from loupe.functions.dates import utc_day
from loupe.operators import evaluation as E
from loupe.operators import forest as FO
from loupe.operators import scoring as SC
from loupe.plans.applicants import FEATURES
from loupe.plans.repayments import distinct_records, repayments
from loupe.session import read_table, scratch_dir
from loupe.sources import intake as I

SEED = 1337


def forest_fit(spark: SparkSession, data_dir: str, mode: str = "standard", num_trees: int | None = None,
               sample_size: int = 256, seed: int = SEED) -> DataFrame:
    """Train a forest on applicant features; the node table and model row are written, the nodes returned."""
    apps = read_table(spark, data_dir, "applicants")
    path = scratch_dir(spark, "forest-model")
    model = FO.fit_isolation_forest(apps, FEATURES, ["applicant_id"], mode=mode, num_trees=num_trees,
                                    sample_size=sample_size, seed=seed, path=path)
    return model.nodes


def forest_train_and_score(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Train a forest on the applicant book, keep it, and score every applicant with it."""
    apps = read_table(spark, data_dir, "applicants")
    model = FO.fit_isolation_forest(apps, FEATURES, ["applicant_id"], seed=seed, path=scratch_dir(spark, "forest-model"))
    return model.score(apps, ["applicant_id"])


SWEEP_MODES = ("compat", "standard")
SWEEP_TREES = (2, 10, 100)
SWEEP_SAMPLES = (64, 256, 1024)


def _rounded_auc(scored: DataFrame, key: str) -> DataFrame:
    """AUC by ``key`` of scores against delinquency, on scores rounded to six places."""
    labelled = scored.where(F.col("score").isNotNull() & F.col("delinquent").isin(0, 1))
    return E.exact_auc(labelled.select(key, F.round("score", 6).alias("score"), F.col("delinquent").alias("label")), [key])


def forest_settings_sweep(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """How well forests of different mode, size and sample rank delinquency; the best one is kept.

    Trees are drawn one by one, so a forest of few trees is the beginning of the largest with
    the same mode and sample: six trainings serve all eighteen forests, and one pass scores them.
    """
    run = scratch_dir(spark, "forest-sweep")
    apps = read_table(spark, data_dir, "applicants")
    forests, tables = [], []
    for mode in SWEEP_MODES:
        for sample in SWEEP_SAMPLES:
            largest = FO.fit_isolation_forest(apps, FEATURES, ["applicant_id"], mode=mode, num_trees=max(SWEEP_TREES),
                                              sample_size=sample, seed=seed, path=f"{run}/{mode}-{sample}")
            for trees in SWEEP_TREES:
                forests.append(replace(largest, nodes=largest.nodes.where(F.col("tree_id") < trees), num_trees=trees))
                tables.append(forests[-1].saved_tables(len(forests)))
    models, nodes = (reduce(DataFrame.unionByName, part) for part in zip(*tables))
    nodes.write.parquet(f"{run}/nodes")
    loaded = SC.load_forests(models, spark.read.parquet(f"{run}/nodes"))
    aucs = {r["model_id"]: r for r in _rounded_auc(SC.score(apps, loaded, ["delinquent"]), "model_id").collect()}
    rows = []
    for at, forest in enumerate(forests, start=1):
        n_pos, n_neg, auc = (aucs[at]["n_pos"], aucs[at]["n_neg"], aucs[at]["auc"]) if at in aucs else (0, 0, None)
        rows.append((forest.mode, forest.num_trees, forest.sample_size, forest.max_height, n_pos, n_neg, auc))
    judged = [at for at, row in enumerate(rows) if row[-1] is not None]
    best = min(judged, key=lambda at: (-rows[at][-1], rows[at][1], rows[at][2], rows[at][0]), default=None)
    if best is not None:
        forests[best].save(f"{run}/chosen")
    return spark.createDataFrame([(*row, at == best) for at, row in enumerate(rows)],
                                 "mode string, num_trees int, sample_size int, max_height int, n_pos long, n_neg long, "
                                 "auc double, chosen boolean")


def forest_walk_forward(spark: SparkSession, data_dir: str, num_trees: int = 100, sample_size: int = 256,
                        seed: int = SEED) -> DataFrame:
    """Quarterly retraining in hindsight: each quarter's applicants scored by a forest of earlier applicants only.

    Quarters are numbered by the calendar, and a quarter's trees by its number, so later
    applicants change none of its draws.  All forests grow in one plan, and one pass scores
    every applicant with the forest of its own quarter.
    """
    run = scratch_dir(spark, "walk-forward")
    day = utc_day(F.col("applied_at"))
    apps = read_table(spark, data_dir, "applicants").where("applied_at IS NOT NULL") \
        .withColumn("quarter", (F.year(day) * 4 + F.quarter(day) - 1).cast("int"))
    x = FO.feature_array(FEATURES)
    counts = apps.groupBy("quarter").agg(F.count(F.lit(1)).alias("applicants"), F.count(F.when(FO.finite(x), 1)).alias("usable")) \
        .orderBy("quarter").collect()
    quarters, earlier = [], 0
    for r in counts:
        quarters.append((r["quarter"], earlier, r["applicants"]))
        earlier += r["usable"]
    trained = [(quarter, n) for quarter, n, _ in quarters if n >= 3]
    aucs = spark.createDataFrame([], "quarter int, n_pos long, n_neg long, auc double")
    if trained:
        ids = ["applicant_id"]
        # Every forest draws from a pool of its own, whose size its parameters bound.
        pool = [F.struct(F.lit(quarter).alias("quarter"), F.lit(n).cast("long").alias("n"),
                         F.lit(min(1.0, (1.1 * num_trees * sample_size + 64.0) / n)).alias("rate")) for quarter, n in trained]
        u = FO.fast_uniform(seed, "pool", F.col("applicant_id"))
        rows = apps.select("applicant_id", x.alias("_x"), "quarter", u.alias("_u")).where(FO.finite(F.col("_x"))) \
            .select(*ids, "_x", F.explode(F.filter(F.array(*pool), lambda f: (F.col("quarter") < f["quarter"]) & (F.col("_u") < f["rate"]))).alias("f"))
        first = F.col("f.quarter") * num_trees
        samples = FO.own_samples(rows, ids, F.sequence(first, first + (num_trees - 1)), F.least(F.lit(sample_size), F.col("f.n")),
                                 F.col("f.n") * F.col("f.rate"), seed)
        nodes = FO.grow(samples, len(FEATURES), default_height("standard", sample_size), seed, sink=f"{run}/nodes")
        forests = [FO.ForestModel(nodes, "standard", seed, num_trees, sample_size, default_height("standard", sample_size), n,
                                  FEATURES).model_row(spark, quarter) for quarter, n in trained]
        models = reduce(DataFrame.unionAll, forests)
        models.write.parquet(f"{run}/models")
        loaded = SC.load_forests(models, nodes.withColumn("model_id", F.floor(F.col("tree_id") / num_trees).cast("int")))
        aucs = _rounded_auc(SC.score(apps, loaded, ["quarter", "delinquent"], model_column="quarter"), "quarter")
    start = F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 1, F.lit(1))
    return spark.createDataFrame(quarters, "quarter int, n_train long, applicants long").join(aucs, "quarter", "left").select(
        start.alias("quarter"), "n_train", "applicants", F.coalesce("n_pos", F.lit(0).cast("long")).alias("n_pos"),
        F.coalesce("n_neg", F.lit(0).cast("long")).alias("n_neg"), "auc")


def _header_names(classified: DataFrame) -> list[str]:
    first = (classified.where(F.col("line_no") == 1).orderBy("received_at", "file_name")
             .select("header").limit(1).collect())
    return list(first[0]["header"][2:]) if first else []


def anomaly_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Clean intake files, train a compat-mode forest on all accepted rows, score the first k rows.

    The feature table and quarantine are written as in intake parsing and the
    trained model is kept; only the k earliest rows are scored, after a
    top-k that exchanges at most k rows per task.
    """
    run = scratch_dir(spark, "anomaly-report")
    lines = read_table(spark, data_dir, "intake_lines").select("file_name", "line_no", "line", "received_at")
    classified = I.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = I.accepted_rows(classified)
    accepted.select("file_name", "line_no", "row_id", "label", "features").write.parquet(f"{run}/features")
    I.quarantined(classified).write.parquet(f"{run}/quarantine")
    names = _header_names(classified)
    first = (accepted.select("file_name", "line_no", "row_id", "label", "received_at", "features")
             .orderBy("received_at", "file_name", "line_no").limit(k).persist(StorageLevel.MEMORY_AND_DISK))
    first.count()
    classified.unpersist()
    rows = spark.read.parquet(f"{run}/features")
    model = FO.fit_isolation_forest(rows, "features", ["file_name", "line_no"], feature_names=names or None,
                                    mode="compat", num_trees=2, sample_size=256, seed=SEED, path=f"{run}/model")
    names = model.feature_names
    wide = first.select("file_name", "line_no", "row_id", "label", "received_at",
                        *[F.col("features")[i].alias(n) for i, n in enumerate(names)])
    scored = model.score(wide, ["file_name", "line_no", "row_id", "label", "received_at"])
    return scored.orderBy("received_at", "file_name", "line_no").select("file_name", "line_no", "row_id", "label",
                                                                         "score")


ACCOUNT_FEATURES = ["records", "late_share", "max_days_late", "paid_ratio"]


def account_features(records: DataFrame, *spans: str) -> DataFrame:
    """Repayment-behaviour features per account (and span, if any) from de-duplicated records (one aggregation)."""
    due = F.sum("amount_due")
    return (records.groupBy(*spans, "account_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 (F.count(F.when(F.col("days_late") > 0, 1)) / F.count("days_late")).alias("_ls"),
                 F.count("days_late").alias("_known"),
                 F.max("days_late").alias("max_days_late"),
                 F.sum(F.coalesce(F.col("amount_paid"), F.lit(0.0))).alias("_paid"), due.alias("_due"))
            .select(*spans, "account_id", "records",
                    F.when(F.col("_known") > 0, F.col("_ls")).alias("late_share"), "max_days_late",
                    F.when(F.col("_due") != 0, F.col("_paid") / F.col("_due")).alias("paid_ratio")))


def account_anomaly_scores(spark: SparkSession, data_dir: str, num_trees: int = 100, sample_size: int = 256,
                           seed: int = SEED) -> DataFrame:
    """Per-account repayment features, a standard-mode forest trained on them, and every account's score."""
    run = scratch_dir(spark, "account-anomalies")
    feed = repayments(spark, data_dir)
    records = distinct_records(feed, ["payment_id", "account_id", "days_late", "amount_paid", "amount_due"])
    account_features(records).write.parquet(f"{run}/features")
    feats = spark.read.parquet(f"{run}/features")
    model = FO.fit_isolation_forest(feats, ACCOUNT_FEATURES, ["account_id"], mode="standard",
                                    num_trees=num_trees, sample_size=sample_size, seed=seed, path=f"{run}/model")
    scored = model.score(feats, ["account_id", *ACCOUNT_FEATURES])
    return scored.select("account_id", "records", "late_share", "max_days_late", "paid_ratio", "score")


ACCOUNT_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT ON (payment_id) * FROM repayments)
SELECT account_id, count(*) AS records,
       CASE WHEN count(days_late) > 0 THEN count(*) FILTER (WHERE days_late > 0) / count(days_late) END AS late_share,
       max(days_late) AS max_days_late,
       CASE WHEN sum(amount_due) <> 0 THEN sum(coalesce(amount_paid, 0)) / sum(amount_due) END AS paid_ratio
FROM r GROUP BY account_id
"""
