"""Retail repair rules on hand-made rows."""

import datetime as dt
import math
import os

import pytest

from tessera.operators import retail as R
from tessera.plans.retail import load_sales_csv

SCHEMA = (
    "transaction_id string, customer_id string, category string, item string, price_per_unit double, "
    "quantity double, total_spent double, payment_method string, location string, "
    "transaction_date date, discount_applied boolean"
)
D = dt.date(2024, 3, 3)


def row(tid, item, price, qty, total, cat="c"):
    return (tid, "cust", cat, item, price, qty, total, "Cash", "Online", D, None)


def test_imputation_cases(spark):
    rows = [
        row("t1", "x", 2.5, 4.0, None), row("t2", "x", 4.0, None, 10.0), row("t3", "x", None, 3.0, 10.0),
        row("t4", "x", 0.0, None, 10.0), row("t5", "x", None, 0.0, 10.0), row("t6", "x", 5.0, None, None),
        row("t7", "x", 2.0, 2.0, 99.0),
    ]
    out = {r["transaction_id"]: r for r in R.clean_sales(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out["t1"]["total_spent"] == 10.0
    assert out["t2"]["quantity"] == 3.0
    assert out["t3"]["price_per_unit"] == 3.33
    assert set(out) == {"t1", "t2", "t3", "t7"}
    assert (out["t7"]["price_per_unit"], out["t7"]["quantity"], out["t7"]["total_spent"]) == (2.0, 2.0, 99.0)
    assert out["t1"]["day_of_week"] == 1 and out["t1"]["transaction_month"] == 3


def test_item_restore_never_multiplies_rows(spark):
    rows = [row("a1", "b", 3.0, 1.0, 3.0), row("a2", "a", 3.0, 1.0, 3.0), row("a3", None, 3.0, 1.0, 3.0)]
    out = R.restore_item_names(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 3
    assert {r["transaction_id"]: r["item"] for r in out}["a3"] == "a"


def test_null_required_field_fails_the_job(spark):
    rows = [("t1", None, "c", "x", 1.0, 1.0, 1.0, None, None, D, None)]
    with pytest.raises(Exception):
        R.clean_sales(spark.createDataFrame(rows, SCHEMA)).collect()


HEADER = " Transaction ID,Customer ID,Category,Item,Price Per Unit,Quantity,Total Spent,Payment Method,Location,Transaction Date,discount applied \n"


def load(spark, folder, *files):
    inbox = f"{folder}/{len(os.listdir(folder))}"
    os.makedirs(inbox)
    for i, text in enumerate(files):
        with open(f"{inbox}/{i}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return load_sales_csv(spark, inbox, f"{inbox}-out"), f"{inbox}-out"


def test_sales_files_keep_every_value(spark, tmp_dir):
    # Made-up lines with commas, quotes, line breaks, outer spaces, empty text and NaN.
    first = HEADER + 't1,c1,"a, ""b""\nc\r\nd", x ,2.0,3,,"",,2024-01-31,\nt2,c1, z ,,NaN,1.0,5,Cash,"\\",2024-02-01,True\n'
    second = HEADER + "t2,c1, z ,,NaN,1.0,5,Cash,\\,2024-02-01,true\nt3,c2,k,,,,7,,,2024-01-01,false\n"
    sales, _ = load(spark, tmp_dir, first, second)
    rows = sorted(map(tuple, sales.collect()))
    assert rows[0] == ("t1", "c1", 'a, "b"\nc\r\nd', " x ", 2.0, 3.0, 6.0, "", None, dt.date(2024, 1, 31), None, 4, 1)
    assert [r[:4] + r[5:] for r in rows[1:]] == [("t2", "c1", " z ", None, 1.0, 5.0, "Cash", "\\", dt.date(2024, 2, 1), True, 5, 2)] * 2
    assert all(math.isnan(r[4]) for r in rows[1:])


@pytest.mark.parametrize(
    "text",
    [
        HEADER.replace(",Quantity", "") + "t,c,k,x,1,1,Cash,Web,2024-01-01,true\n",
        HEADER.replace("Quantity", "Amount") + "t,c,k,x,1,1,1,Cash,Web,2024-01-01,true\n",
        HEADER + "t,c,k,x,1,1,1,Cash,Web,2024-01-01\n",
        HEADER + "t,c,k,x,1,1,1,Cash,Web,2024-01-01,true,more\n",
        HEADER + "t,c,k,x,one,1,1,Cash,Web,2024-01-01,true\n",
        HEADER + "t,c,k,x,1,1,1,Cash,Web,31.01.2024,true\n",
        HEADER + "t,,k,x,1,1,1,Cash,Web,2024-01-01,true\n",
    ],
    ids=["missing column", "other column", "short line", "long line", "price", "date", "null customer"],
)
def test_bad_sales_files_fail_before_anything_is_written(spark, tmp_dir, text):
    good = HEADER + "t,c,k,x,1,1,1,Cash,Web,2024-01-01,true\n"
    with pytest.raises(Exception):
        load(spark, tmp_dir, good, text)
    assert not any(name.endswith("-out") for name in os.listdir(tmp_dir))


def test_stored_reports_equal_those_of_the_sales(spark, tmp_dir):
    lines = "".join(f"t{i},c{i % 13},k{i % 7},x,{i % 5}.5,{i % 4},,{['Cash', '', 'Card'][i % 3]},{'Web' if i % 2 else ''},2024-0{1 + i % 9}-1{i % 8},\n" for i in range(300))
    sales, target = load(spark, tmp_dir, HEADER + lines)
    want = {
        "top_categories": R.top_categories(sales), "customer_lifetime_value": R.customer_lifetime_value(sales),
        "avg_spend_by_payment": R.avg_spend_by_payment(sales), "avg_spend_by_location": R.avg_spend_by_location(sales),
        "avg_spend_by_weekday": R.avg_spend_by_weekday(sales), "avg_spend_by_month": R.avg_spend_by_month(sales),
    }
    assert sorted(os.listdir(f"{target}/reports")) == sorted(want)
    for name, report in want.items():
        stored = spark.read.parquet(f"{target}/reports/{name}")
        assert stored.columns == report.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, report.collect())), name


def test_customer_scores_share_ties_and_rank_nan_highest(spark):
    # Made-up customers: every value of each measure occurs several times.
    nan, day = math.nan, lambda d: dt.date(2024, 1, d)
    rows = [(f"c{i}", f"t{i}-{k}", day(1 + i % 7), nan if i == 3 else float(i // 4)) for i in range(23) for k in range(1 + i % 3)]
    sales = spark.createDataFrame(rows, "customer_id string, transaction_id string, transaction_date date, total_spent double")
    found = R.customer_rfm_scores(sales.repartition(5)).collect()
    rank = lambda v: (v != v, 0 if v != v else v)
    for measure, better in {"recency": lambda r: -r["recency_days"], "frequency": lambda r: r["frequency"], "monetary": lambda r: r["monetary"]}.items():
        for r in found:
            worse = sum(rank(better(o)) < rank(better(r)) for o in found)
            assert r[f"{measure}_score"] == 1 + 5 * worse // len(found)
    assert len(found) == 23 and R.customer_rfm_scores(sales.limit(0)).count() == 0
