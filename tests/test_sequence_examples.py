"""Worked sequence examples run end to end through the repayment jobs on tables built here."""

import datetime as dt

import pytest

from loupe.plans import repayments as R

REPAYMENT_SCHEMA = ("payment_id long, account_id long, installment_no long, due_date timestamp, paid_at timestamp, "
                    "amount_due double, amount_paid double, days_late int, rate_factor double, channel string, "
                    "loaded_at timestamp")
DAY0 = dt.datetime(2022, 1, 1)


def _rows(account, values, installments=None, rates=None):
    installments = installments or list(range(1, len(values) + 1))
    out = []
    for i, v in enumerate(values):
        day = DAY0 + dt.timedelta(hours=i)
        out.append((account * 1_000_000 + i, account, installments[i], day, None,
                    float(v or 0.0), 0.0, v, (rates[i] if rates else 1.0), "ach", day))
    return out


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Accounts: 1 = [1..5]; 3 = [1, NULL, 3]; 5 = [0, 0, 7, 0, 9]; 6 = 100000..1 then [1, 2, 3, 4, 6];
    7 and 8 for the order check; applicant 4 has no repayments (made-up rows for the test)."""
    rows = _rows(1, [1, 2, 3, 4, 5], rates=[-2.0] * 5)
    rows += _rows(3, [1, None, 3], rates=[1.0, None, 3.0])
    rows += _rows(5, [0, 0, 7, 0, 9])
    rows += _rows(6, list(range(100000, 0, -1)) + [1, 2, 3, 4, 6])
    rows += _rows(7, [5, 5, 5], installments=[13, 2, 3])
    rows += _rows(8, [5, 5, 5], installments=[1, None, 3])
    rows += _rows(9, [5], installments=[7])
    rows.append(rows[0])  # a re-delivered copy of account 1's first record
    folder = tmp_path_factory.mktemp("seq")
    spark.createDataFrame(rows, REPAYMENT_SCHEMA).write.parquet(str(folder / "repayments.parquet"))
    apps = [(i, DAY0) for i in (1, 3, 4, 5)]
    spark.createDataFrame(apps, "applicant_id long, applied_at timestamp").write.parquet(
        str(folder / "applicants.parquet"))
    return str(folder)


def _seq(df, account):
    return [r["days_late"] for r in df.where(f"account_id = {account}").orderBy("position").collect()]


@pytest.mark.parametrize("n,want", [(1, [1, 2, 3, 4, 5]), (3, [3, 4, 5]), (10, [])])
def test_skip(spark, tables, n, want):
    # account 1 holds a repeated copy of its first record, so the sequence is [1, 1, 2, 3, 4, 5]
    assert _seq(R.skip_first(R._seq_rows(spark, tables), n), 1) == want


def test_skip_while_on_time(spark, tables):
    df = R.seq_skip_while(spark, tables)
    assert _seq(df, 5) == [7, 0, 9]
    assert [r["position"] for r in df.where("account_id = 5").orderBy("position").collect()] == [1, 2, 3]
    assert _seq(df, 3) == [1, None, 3]


def test_drop_last_and_reverse(spark, tables):
    assert _seq(R.seq_drop_last(spark, tables), 1) == [1, 1, 2, 3, 4]
    assert _seq(R.seq_reverse(spark, tables), 1) == [5, 4, 3, 2, 1, 1]


def test_replace_first_and_append(spark, tables):
    replaced = R.seq_replace_first(spark, tables)
    assert _seq(replaced, 1) == [0, 1, 2, 3, 4, 5]
    assert [(r["position"], r["payment_id"], r["days_late"]) for r in replaced.where("account_id = 4").collect()] == [
        (1, None, 0)]
    appended = R.seq_append(spark, tables)
    assert _seq(appended, 1) == [1, 1, 2, 3, 4, 5, 0]
    assert [(r["position"], r["payment_id"]) for r in appended.where("account_id = 4").collect()] == [(1, None)]


def test_length_sum_product(spark, tables):
    length = {r["account_id"]: r["rows"] for r in R.seq_length(spark, tables).collect()}
    assert (length[1], length[3], length[4]) == (6, 3, 0)
    total = {r["account_id"]: r["total_days_late"] for r in R.seq_sum(spark, tables).collect()}
    assert (total[3], total[4], total[6]) == (4, 0, 5000050016)
    growth = {r["account_id"]: r["growth"] for r in R.seq_product(spark, tables).collect()}
    assert growth[3] == 3.0 and growth[4] == 1.0


def test_fold_both_ways(spark, tables):
    folds = {r["account_id"]: r for r in R.seq_fold(spark, tables).collect()}
    # account 1 steps b <- -2b + x over [1, 1, 2, 3, 4, 5]
    left = right = 0.0
    xs = [1, 1, 2, 3, 4, 5]
    for x in xs:
        left = -2 * left + x
    for x in reversed(xs):
        right = -2 * right + x
    assert (folds[1]["balance_left"], folds[1]["balance_right"]) == (left, right)
    assert (folds[4]["balance_left"], folds[4]["balance_right"]) == (0.0, 0.0)


def test_order_check(spark, tables):
    ordered = {r["account_id"]: r["ordered"] for r in R.seq_is_ordered(spark, tables).collect()}
    assert ordered[3] and ordered[5] and ordered[9] and ordered[4]
    assert not ordered[1]      # the repeated copy repeats installment 1
    assert not ordered[7] and not ordered[8]
