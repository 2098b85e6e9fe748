"""The GA3 models and the incremental product load on the golden export."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_AS_OF, _hit, ga3_golden, ga3_session
from webtrail.plans import loads
from webtrail.plans.ga3_analysis import ga3_product_funnel
from webtrail.plans.ga3_staging import ga3_list_interactions, ga3_products, ga3_transactions
from webtrail.plans.loads import load_products, products_daily_runs, read_products
from webtrail.sources.schemas import GA3_SESSIONS
from webtrail.sources.tables import SchemaChangeError, overwrite_partitions, read_table, stored_table, write_table

AS_OF = dt.date(*GOLDEN_AS_OF)


@pytest.fixture(scope="module")
def sessions(spark):
    return ga3_golden(spark).cache()


def test_products(sessions):
    rows = ga3_products(sessions, AS_OF).collect()
    assert len(rows) == 6
    assert sorted(r["page"] for r in rows) == ["", "/c", "/c", "/c", "/c", "/c"]
    no_visitor = [r for r in rows if r["page"] == ""]
    assert no_visitor[0]["session_id"] is None
    assert dt.date(2023, 12, 1) not in {r["date"] for r in rows}
    assert dt.date(2023, 12, 2) in {r["date"] for r in rows}


def test_transactions(sessions):
    rows = sorted(ga3_transactions(sessions, AS_OF).collect(), key=lambda r: r["ga_transaction_order_value"])
    got = [
        (r["ga_session_id"], r["ga_transaction_id"], r["ga_transaction_order_value"], r["ga_transaction_tax"], r["ga_transaction_shipping"])
        for r in rows
    ]
    assert got == [("1_007", "T1", 0.501, 1.235, None), (None, "T1", 2.0, 0.0, 0.0)]


def test_list_interactions(sessions):
    rows = ga3_list_interactions(ga3_products(sessions, AS_OF)).collect()
    assert len(rows) == 6
    assert sum(r["list_impression"] is not None for r in rows) == 2
    assert sum(r["list_click"] is not None for r in rows) == 1
    assert sum(r["list_impression"] is None and r["list_click"] is None for r in rows) == 3


def test_incremental_sequence(spark, sessions, scratch):
    target = f"{scratch}/products"
    first = load_products(spark, sessions, target, AS_OF)
    assert first.mode == "full"
    stored = read_products(spark, target)
    assert stored.count() == 6
    assert stored.select("date").distinct().count() == 3

    again = load_products(spark, sessions, target, AS_OF)
    assert read_products(spark, target).count() == 6 and again.resumed

    # Late one-product sessions for the 28th and 29th.
    late = [
        ga3_session("20240128", 8, "009", [_hit("/late", "other", "L")]),
        ga3_session("20240129", 9, "009", [_hit("/late", "other", "L")]),
    ]
    grown = ga3_golden(spark, late)
    third = load_products(spark, grown, target, dt.date(2024, 1, 31))
    assert third.mode == "incremental" and third.batch_from == dt.date(2024, 1, 29)
    rows = read_products(spark, target).collect()
    assert len(rows) == 8
    late_days = sorted(r["date"] for r in rows if r["page"] == "/late")
    assert late_days == [dt.date(2024, 1, 29)]
    assert dt.date(2024, 1, 30) in {r["date"] for r in rows}
    assert dt.date(2023, 12, 2) in {r["date"] for r in rows}


@pytest.mark.parametrize("change", ["added", "removed", "retyped"])
def test_schema_change_refuses_load(spark, sessions, scratch, change):
    target = f"{scratch}/products"
    original = f"{scratch}/original"
    load_products(spark, sessions, original, AS_OF)
    table = read_table(spark, original)
    if change == "added":
        table = table.withColumn("extra", F.lit("x"))
    elif change == "removed":
        table = table.drop("productBrand")
    else:
        table = table.withColumn("productListPosition", F.col("productListPosition").cast("int"))
    write_table(table, target, ["date"])
    before = Counter(map(tuple, read_table(spark, target).collect()))
    with pytest.raises(SchemaChangeError) as err:
        load_products(spark, sessions, target, dt.date(2024, 1, 31))
    assert [c.change for c in err.value.changes] == [
        {"added": "removed", "removed": "added", "retyped": "retyped"}[change]
    ]
    assert Counter(map(tuple, read_table(spark, target).collect())) == before


def _dated(day, visit_id, shard):
    """A one-product session whose ``date`` is ``day`` but which sits in shard ``shard``."""
    return (day, visit_id, "010", "Direct", ("(not set)",), ("desktop",), [_hit(f"/s{visit_id}", "other", "P")], shard)


def test_daily_runs_keep_every_shard_when_dates_leave_their_shard(spark, scratch):
    # Made-up shards: 0111 holds a session dated two days ahead, 0113 one dated two days back.
    shards = [
        _dated("20240110", 1, "20240110"),
        _dated("20240111", 2, "20240111"),
        _dated("20240113", 3, "20240111"),
        _dated("20240112", 4, "20240112"),
        _dated("20240113", 5, "20240113"),
        _dated("20240111", 6, "20240113"),
        _dated("20240114", 7, "20240114"),
    ]
    sessions = spark.createDataFrame(shards, ga3_golden(spark).schema)
    target = f"{scratch}/daily_products"
    runs = products_daily_runs(spark, sessions, target, dt.date(2024, 1, 11), dt.date(2024, 1, 15))
    assert [r.mode for r in runs] == ["full"] + ["incremental"] * 4
    assert [r.batch_from for r in runs[1:]] == [dt.date(2024, 1, d) for d in (10, 11, 12, 13)]
    rows = read_products(spark, target).collect()
    assert sorted((r["page"], r["date"].day) for r in rows) == [
        ("/s1", 10), ("/s2", 11), ("/s3", 13), ("/s4", 12), ("/s5", 13), ("/s6", 11), ("/s7", 14)
    ]


def test_product_funnel(spark):
    # Made-up hits: impressions of A and B, a click, a detail view, a cart addition and a purchase of A.
    sessions = spark.createDataFrame(
        [
            ga3_session("20240110", 1, "v1", [
                _hit("/l", "eec.productImpression", "A B A"),
                _hit("/l", "eec.productClick", "A"),
                _hit("/p", "eec.productDetail", "A"),
                _hit("/p", "eec.addToCart", "A"),
                _hit("/p", "EEC.productClick", "A"),
            ]),
            ga3_session("20240110", 2, "v2", [_hit("/p", "eec.productDetail", "A B")]),
            ga3_session("20240111", 1, "v1", [_hit("/done", None, "A", "T9 1000000 0 0")]),
            ga3_session("intraday_20240112", 3, "v3", [_hit("/done", None, "B", "T8 1000000 0 0")]),
        ],
        GA3_SESSIONS,
    )
    got = {r["productSKU"]: tuple(r)[1:] for r in ga3_product_funnel(sessions).collect()}
    assert got == {
        "A": (2, 1, 2, 1, 1, 0.5),
        "B": (1, 0, 1, 0, 0, 0.0),
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_runs_hold_every_shard_once_on_generated_shards(spark, scratch, seed):
    rng = random.Random(seed)
    first_run = dt.date(2024, 1, 12)
    shards = [first_run - dt.timedelta(days=d) for d in range(1, 5)]
    shards += [first_run + dt.timedelta(days=d) for d in range(0, 5) if rng.random() < 0.8]
    rows, visit = [], 0
    for shard in shards:
        for _ in range(rng.randint(1, 3)):
            visit += 1
            day = shard + dt.timedelta(days=rng.choice([-3, -1, 0, 0, 0, 1, 2]))
            rows.append(_dated(day.strftime("%Y%m%d"), visit, shard.strftime("%Y%m%d")))
    sessions = spark.createDataFrame(rows, ga3_golden(spark).schema)
    last_run = first_run + dt.timedelta(days=5)
    target = f"{scratch}/generated_{seed}"
    products_daily_runs(spark, sessions, target, first_run, last_run)
    got = Counter((r["page"], r["date"]) for r in read_products(spark, target).collect())
    expected = Counter(
        (f"/s{r[1]}", dt.datetime.strptime(r[0], "%Y%m%d").date())
        for r in rows
        if dt.datetime.strptime(r[7], "%Y%m%d").date() < last_run
    )
    assert got == expected


def test_emptied_product_table_is_loaded_in_full_again(spark, scratch):
    # Made-up shards; the table is emptied between two runs of the same date.
    sessions = spark.createDataFrame([_dated(f"202401{d}", d, f"202401{d}") for d in range(10, 15)], ga3_golden(spark).schema)
    target, as_of = f"{scratch}/emptied", dt.date(2024, 1, 15)
    load_products(spark, sessions, target, dt.date(2024, 1, 14))
    assert load_products(spark, sessions, target, as_of).mode == "incremental"
    before = Counter(map(tuple, read_products(spark, target).collect()))
    write_table(spark.createDataFrame([], read_table(spark, target).schema), target, ["shard_date"])
    again = load_products(spark, sessions, target, as_of)
    assert (again.mode, again.resumed) == ("full", False)
    assert Counter(map(tuple, read_products(spark, target).collect())) == before
    restarted = load_products(spark, sessions, target, as_of)
    assert (restarted.mode, restarted.resumed) == ("full", True)
    assert Counter(map(tuple, read_products(spark, target).collect())) == before


def test_redelivered_shard_replaces_its_rows_whole(spark, scratch):
    # Made-up shards: the second delivery corrects one session's date and empties another shard.
    schema = ga3_golden(spark).schema
    first = [_dated("20240112", 1, "20240112"), _dated("20240113", 2, "20240113"), _dated("20240112", 3, "20240113"), _dated("20240114", 4, "20240114")]
    no_products = ("20240114", 4, "010", "Direct", ("(not set)",), ("desktop",), [], "20240114")
    second = [_dated("20240112", 1, "20240112"), _dated("20240113", 2, "20240113"), _dated("20240113", 3, "20240113"), no_products]
    target, fresh, as_of = f"{scratch}/redelivered", f"{scratch}/fresh", dt.date(2024, 1, 15)
    load_products(spark, spark.createDataFrame(first, schema), target, as_of)
    load_products(spark, spark.createDataFrame(second, schema), target, as_of)
    load_products(spark, spark.createDataFrame(second, schema), fresh, as_of)
    got, expected = (Counter(map(tuple, read_products(spark, t).collect())) for t in (target, fresh))
    assert got == expected
    assert sum(got.values()) == 3


def test_each_load_reads_its_sessions_once(spark, scratch):
    # Made-up shards of five days.
    sessions = spark.createDataFrame([_dated(f"202401{d}", d, f"202401{d}") for d in range(10, 15)], ga3_golden(spark).schema)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    counted = sessions.mapInArrow(count, sessions.schema)
    for runs, day in enumerate((13, 14, 15), 1):
        load_products(spark, counted, f"{scratch}/once", dt.date(2024, 1, day))
        assert read.value == 5 * runs
    assert sorted(row["page"] for row in read_products(spark, f"{scratch}/once").collect()) == [f"/s{d}" for d in range(10, 15)]


@pytest.mark.parametrize("likely", [None, dt.date(2024, 1, 9), dt.date(2024, 1, 11), dt.date(2024, 1, 13)])
def test_the_latest_loaded_day_is_found_wherever_the_search_begins(spark, likely):
    stored = spark.sql("select explode(array(date'2024-01-10', date'2024-01-11', date'2024-01-14')) as shard_date")
    assert loads.latest_loaded_day(stored, dt.date(2024, 1, 14), likely=likely) == dt.date(2024, 1, 11)


@pytest.mark.parametrize("first_runs", [0, 1])
@pytest.mark.parametrize("next_day", [0, 1])
def test_a_stopped_load_is_completed_by_the_next_run(spark, scratch, monkeypatch, first_runs, next_day):
    # Made-up shards; the stopped run has stored only its two newest ones.
    sessions = spark.createDataFrame([_dated(f"202401{d}", d, f"202401{d}") for d in range(10, 20)], ga3_golden(spark).schema)
    target, as_of = f"{scratch}/stopped", dt.date(2024, 1, 18)
    if first_runs:
        load_products(spark, sessions, target, dt.date(2024, 1, 13))

    def stop_midway(batch, path):
        overwrite_partitions(batch.where("shard_date >= '2024-01-16'"), path, ["date", "shard_date"])
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(loads, "replace_product_partitions", stop_midway)
        with pytest.raises(InterruptedError):
            load_products(spark, sessions, target, as_of)
    load_products(spark, sessions, target, as_of + dt.timedelta(days=next_day), days=8)
    pages = sorted(row["page"] for row in read_products(spark, target).collect())
    assert pages == [f"/s{d}" for d in range(10, 18 + next_day)]


def test_products_are_stored_by_day(spark, scratch):
    # Made-up sessions of two days in one shard.
    sessions = spark.createDataFrame([_dated("20240110", 1, "20240110"), _dated("20240109", 2, "20240110")], ga3_golden(spark).schema)
    load_products(spark, sessions, f"{scratch}/by_day", dt.date(2024, 1, 11))
    files = read_products(spark, f"{scratch}/by_day").inputFiles()
    assert {path.split("/by_day/")[1].rpartition("/")[0] for path in files} == {"date=2024-01-10/shard_date=2024-01-10", "date=2024-01-09/shard_date=2024-01-10"}


def test_unreadable_table_is_an_error(spark, scratch):
    spark.range(1).selectExpr("'not parquet' value").write.text(scratch)
    with pytest.raises(Exception):
        stored_table(spark, scratch).collect()
    assert stored_table(spark, f"{scratch}/absent") is None
