"""Operators on small hand-built rows, including the awkward ones: ties,
values on bin edges, empty inputs, hot keys and changed partitioning."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from tablewright.functions.nested import flatten_struct, quoted
from tablewright.functions.timestamps import format_duration, parse_wall_clock, seconds_between
from tablewright.functions.values import encode_flag, leading_integer, replace_whole, strip_prefix, whole_number
from tablewright.operators import cleaning, profiling, quality, ranking
from tablewright.operators.lookup import fetch_responses, latest_responses, terms_to_fetch


def test_parse_wall_clock_refuses_second_60_and_trailing_newline(spark):
    df = spark.createDataFrame([("2025-01-06 10:00:59",), ("2025-01-06 10:00:60",), ("2025-01-06 10:00:00\n",)], "s string")
    got = [r.t is None for r in df.select(parse_wall_clock("s", ("yyyy-MM-dd HH:mm:ss",)).alias("t")).collect()]
    assert got == [False, True, True]


def test_parse_wall_clock_layouts(spark):
    rows = [("2025-01-06 10:00:00",), ("01/06/2025 10:00:01",), ("2025-01-06T10:00:02",), ("2025-02-30 10:00:00",),
            ("",), (None,), (" 2025-01-06 10:00:00",), ("2019-05-19T14:36:36.930Z",)]
    df = spark.createDataFrame(rows, "s string")
    feeds = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")
    got = [r.t for r in df.select(parse_wall_clock("s", feeds).alias("t")).collect()]
    assert [None if t is None else t.isoformat() for t in got] == [
        "2025-01-06T10:00:00", "2025-01-06T10:00:01", "2025-01-06T10:00:02", None, None, None, None, None]
    ms = df.select(parse_wall_clock("s", ("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",)).alias("t")).collect()[-1].t
    assert ms.isoformat() == "2019-05-19T14:36:36.930000"


def test_duration_text_and_wrapped_seconds(spark):
    df = spark.createDataFrame([(90061,), (59,), (86400,), (172799,), (0,)], "s long")
    assert [r.t for r in df.select(format_duration("s").alias("t")).collect()] == [
        "1 day, 1:01:01", "0:00:59", "1 day, 0:00:00", "1 day, 23:59:59", "0:00:00"]
    pairs = spark.createDataFrame(
        [("2024-01-01 00:00:00", "2024-01-02 00:00:00"), ("2024-01-01 00:00:10", "2024-01-01 00:00:00"),
         ("2024-01-01 00:00:00", "2024-01-01 23:59:59")], "a string, b string")
    secs = pairs.select(seconds_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("s"))
    assert [r.s for r in secs.collect()] == [0, 86390, 86399]


def test_value_fixes(spark):
    df = spark.createDataFrame([(" 12 ", "34 glasses", "id77", "Y"), ("1.5", "x4", "77", "N"), (None, None, None, "?")],
                               "a string, b string, c string, f string")
    out = df.select(whole_number("a").alias("a"), leading_integer("b").alias("b"), strip_prefix("c", "id").alias("c"),
                    encode_flag("f").alias("f")).collect()
    assert [tuple(r) for r in out] == [(12, 34, "77", 1), (None, None, "77", 0), (None, None, None, None)]
    fixed = spark.createDataFrame([("coper mug",), ("coper mugs",), ("Copper Mug",)], "g string")
    assert [r.g for r in fixed.select(replace_whole("g", {"coper mug": "copper mug"}).alias("g")).collect()] == [
        "copper mug", "coper mugs", "Copper Mug"]


def test_latest_per_key_ties_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "2019-01-01 00:00:00", "b"), (1, "2019-01-01 00:00:00", "a"), (1, "2018-01-01 00:00:00", "0"),
         (2, None, "z"), (2, None, "y"), (None, "2020-01-01 00:00:00", "n")], "k long, t string, f string")
    df = df.withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = ranking.latest_per_key(df.filter(F.col("k").isNotNull()), ["k"],
                                 [F.col("t").desc_nulls_last(), F.col("f").asc()])
    assert sorted((r.k, r.f) for r in got.collect()) == [(1, "a"), (2, "y")]


def test_sequential_ids_and_offsets_ignore_partitioning(spark):
    names = [f"n{random.Random(i).randint(0, 500):04d}" for i in range(3000)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    expected = {n: i for i, n in enumerate(sorted(set(names)))}
    for parts in (1, 7, 31):
        ids = ranking.sequential_ids(df.repartition(parts), "name", "id", start=0)
        assert {r.name: r.id for r in ids.collect()} == expected


def test_rank_chunks_matches_brute_force_with_a_hot_value(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 700) for _ in range(2000)] + [450] * 1000 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "score long").repartition(5)
    got = {r.chunk: (r.min_score, r.max_score, r.rows) for r in ranking.rank_chunks(df, "score", 50).collect()}
    ordered = sorted(v for v in values if v is not None)
    want = {}
    for i in range(0, len(ordered), 50):
        part = ordered[i:i + 50]
        want[i // 50] = (part[0], part[-1], len(part))
    assert got == want


def test_least_hashes_per_group_equal_a_sort(spark):
    # Made-up rows: one group with most rows, one smaller than the sample, tied hashes.
    rng = random.Random(3)
    rows = [(rng.choice([0, 0, 0, 0, 1]), i, f"{rng.randint(0, 4095):03x}") for i in range(5000)] + [(2, 5000 + i, "abc") for i in range(7)]
    df = spark.createDataFrame(rows + [(None, 9999, "000")], "g int, id long, hash string").repartition(6)
    got = ranking.least_hashes_per_group(df, "g", "hash", "id", 100)
    want = [row for g in range(3) for row in sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))[:100]]
    assert got.columns == df.columns and sorted(map(tuple, got.collect())) == sorted(want)


def test_rank_chunks_of_a_value_that_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_CHUNKS", 3)
    df = spark.createDataFrame([(1,)] * 7 + [(5,)] * 100 + [(9,)] * 4, "v long")
    ordered = [1] * 7 + [5] * 100 + [9] * 4
    want = {i // 10: (ordered[i], ordered[min(i + 9, 110)], len(ordered[i : i + 10])) for i in range(0, 111, 10)}
    assert {r.chunk: tuple(r)[1:] for r in ranking.rank_chunks(df, "v", 10).collect()} == want


def test_numeric_summary_without_values_and_without_a_product_of_partitions(spark):
    df = spark.createDataFrame([(v,) for v in (4, 1, 3, 2)], "v long")
    summary = profiling.numeric_summary(df, "v")
    got = {r.statistic: r.value for r in summary.collect()}
    assert (got["25%"], got["50%"], got["75%"], got["count"], got["max"]) == (1.75, 2.5, 3.25, 4.0, 4.0)
    assert "CartesianProduct" not in summary._jdf.queryExecution().executedPlan().toString()
    empty = {r.statistic: r.value for r in profiling.numeric_summary(df.filter("v > 9"), "v").collect()}
    assert len(empty) == 8 and empty.pop("count") == 0 and set(empty.values()) == {None}


def test_first_per_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", 0, None), ("a", 1, 2.0), ("a", 2, 3.0), ("b", 5, None)],
                               "k string, pos long, price double")
    got = {r.k: r.price for r in ranking.first_per_key(df, ["k"], ["price"], "pos").collect()}
    assert got == {"a": 2.0, "b": None}


def test_fixed_width_bins_edges(spark):
    def ranges(values, rule):
        df = spark.createDataFrame([(v,) for v in values], "s long")
        out = profiling.fixed_width_bins(df, "s", 50, rule)
        return [(r.bin, r["count"]) for r in out.orderBy("bin").collect()]

    def below_top(m):
        return F.ceil(m / F.lit(50)) - 1

    # Made-up scores around the range edges.
    assert ranges([0, 49, 50, 650, 699, -1], below_top) == [(i, c) for i, c in enumerate([2, 1] + [0] * 11)]
    assert len(ranges([10, 700], below_top)) == 13
    assert ranges([10, 50], below_top) == []
    assert ranges([], below_top) == []

    def with_top(m):
        return F.floor(m / F.lit(50)) + 1

    assert ranges([0, 700], with_top)[-1] == (14, 1)


def test_equal_width_histogram_edges(spark):
    def hist(values, bins):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        return [(r.bin, r["count"]) for r in profiling.equal_width_histogram(df, "v", bins).orderBy("bin").collect()]

    values = [0.0, 1.0, 2.5, 6.0, 6.0, float("nan"), None]
    want, _ = np.histogram([0.0, 1.0, 2.5, 6.0, 6.0], bins=7)
    assert [c for _, c in hist(values, 7)] == list(want)
    same, _ = np.histogram([3.0, 3.0], bins=4)
    assert [c for _, c in hist([3.0, 3.0], 4)] == list(same)
    assert hist([], 4) == []


def test_grid_counts_include_upper_edge(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (0.5, 0.5), (1.01, 0.5), (-0.1, 0.2)], "x double, y double")
    got = {(r.x_bin, r.y_bin): r["count"] for r in profiling.grid_counts(df, "x", "y", (0, 1), (0, 1), 4).collect()}
    assert got == {(0, 0): 1, (3, 3): 1, (2, 2): 1}


def test_exact_and_approx_quantiles(spark):
    rng = random.Random(11)
    values = [rng.randint(0, 1000) for _ in range(4000)] + [500] * 1000
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(6)
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r.quantile: r.value for r in profiling.exact_quantiles(df, "v", qs).collect()}
    assert got == {q: float(np.percentile(values, q * 100)) for q in qs}
    approx = {r.quantile: r.v for r in profiling.approx_quantiles(df, "v", qs).collect()}
    ordered = sorted(values)
    n = len(ordered)
    for q, v in approx.items():
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        target = -(-int(q * n * 1000) // 1000)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_column_profile_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (None, None), (2.0, "b")], "x double, s string")
    got = {r.column_name: (r.position, r.data_type, r.rows, r.nulls, r.distinct_values)
           for r in profiling.column_profile(df).collect()}
    assert got == {"x": (1, "double", 4, 2, 2), "s": (2, "string", 4, 1, 2)}


def test_step_counts_never_rise(spark):
    df = spark.range(100).withColumn("odd", F.col("id") % 2 == 1)
    out = profiling.step_counts(df, [("all", F.lit(True)), ("odd", F.col("odd")), ("big", F.col("id") > 50)])
    rows = [r.rows for r in out.orderBy("step").collect()]
    assert rows == [100, 50, 25] and rows == sorted(rows, reverse=True)


def test_complete_rows_and_bands(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (2.0, None)], "x double, s string")
    assert cleaning.drop_incomplete_rows(df).count() == 1
    hours = spark.createDataFrame([(h,) for h in range(24)], "h int")
    bands = [r.b for r in hours.select(cleaning.hour_band("h", 4).alias("b")).collect()]
    assert bands == [None if h % 4 == 0 else h // 4 for h in range(24)]


def test_flatten_names_with_dots_hyphens_and_spaces(spark):
    df = spark.createDataFrame([Row(**{"a-b": Row(**{"c.d": 1, "e f": Row(g=[1, 2])})})])
    flat = flatten_struct(df)
    assert flat.columns == ["a-b_c.d", "a-b_e f_g"]
    assert flat.select(F.col(quoted("a-b_c.d"))).first()[0] == 1


def test_key_checks(spark):
    child = spark.createDataFrame([(1, 10), (1, 11), (2, None), (3, 12)], "k long, v long")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    summary = {(r.problem, r.detail): r.rows for r in quality.key_violation_summary(child, ["k"], ["k", "v"]).collect()}
    assert summary == {("repeated key", '{"k":1}'): 2, ("null value", "v"): 1}
    assert [r.k for r in quality.orphans(child, parent, ["k"]).collect()] == [3]


class FakeSearch:
    """A stand-in for the catalog service; its answers are made up for the test."""

    def __call__(self, term):
        if term == "down":
            return 503, None
        if term == "nothing":
            return 200, '{"drinks": null}'
        return 200, '{"drinks": [{"idDrink": "1", "strDrink": "%s", "strGlass": "Tumbler"}]}' % term


def test_fetch_only_new_terms_and_keep_failures(spark):
    stored = spark.createDataFrame(
        [("s", "Known", None, 200, '{"drinks": []}')],
        "search_kind string, search_term string, fetched_at timestamp_ntz, status bigint, body string")
    feed = spark.createDataFrame([("Known",), ("New One",), ("New One",), ("down",), ("nothing",)], "drink string")
    todo = terms_to_fetch(feed, "drink", stored)
    assert sorted(r.drink for r in todo.collect()) == ["New One", "down", "nothing"]
    fetched = fetch_responses(todo, "drink", FakeSearch(), parallel_calls=2, delay_seconds=0)
    got = {r.search_term: r.status for r in fetched.collect()}
    assert got == {"New One": 200, "down": 503, "nothing": 200}
    latest = {r.search_term: r.drinks for r in latest_responses(fetched.unionByName(stored), "s").collect()}
    assert latest["nothing"] is None and latest["New One"][0].strGlass == "Tumbler" and "down" not in latest


def test_sorted_positions_put_nulls_last_and_match_a_sort(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice([None, rng.randint(0, 50)])) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(4)
    got = {r.id: r.position for r in ranking.sorted_positions(df, "v", ["id"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {row[0]: i + 1 for i, row in enumerate(ordered)}


def test_small_profiles(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "b"), ("b", None, None)], "k string, n long, s string")
    assert sorted(tuple(r) for r in profiling.group_max(df, "k").collect()) == [("a", 3, "x"), ("b", None, None)]
    assert sorted(r.k for r in profiling.distinct_values(df, "k").collect()) == ["a", "b"]
    ext = profiling.column_extremes(df, "n").first()
    assert (ext["min"], ext["max"], ext["mean"]) == (1, 3, 2.0)


def test_join_helpers(spark):
    from tablewright.operators import joins

    reports = spark.createDataFrame([(" 7", "r1"), ("8", "r2"), (None, "r3")], "account string, f string")
    accounts = spark.createDataFrame([(7, "a"), (None, "b")], "id long, name string")
    joined = joins.join_on_cast_key(reports, accounts, F.trim("account"), F.col("id"))
    assert [(r.f, r.name) for r in joined.collect()] == [("r1", "a")]

    fact = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "drink string, n long")
    dim = spark.createDataFrame([(10, "x"), (11, "y")], "DrinkID long, DrinkName string")
    swapped = joins.swap_for_id(fact, dim, "drink", "DrinkName", "DrinkID")
    assert sorted(tuple(r) for r in swapped.select("DrinkID", "n").collect()) == [(10, 1), (11, 2)]

    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    flags = {tuple(r) for r in ranking.flag_duplicates(rows, ["k", "v"]).collect()}
    assert flags == {(1, "a", True), (2, "b", False)}
    assert [tuple(r) for r in ranking.duplicate_rows(rows, ["k", "v"]).collect()] == [(1, "a", 2)]



def test_flag_duplicates_with_null_keys(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "b"), (None, None)], "k long, v string")
    got = sorted((r.k if r.k is not None else -1, r.v or "", r.is_duplicate)
                 for r in ranking.flag_duplicates(rows, ["k", "v"]).collect())
    assert got == [(-1, "", False), (1, "", True), (1, "", True), (2, "b", False)]


def test_offsets_with_wide_rows_and_many_keys(spark):
    # Made-up lines: string keys and extra columns, enough rows to be sampled.
    rng = random.Random(21)
    rows = [(rng.choice("abc"), f"d{rng.randint(0, 300):03d}", i, float(rng.randint(1, 9))) for i in range(30000)]
    df = spark.createDataFrame(rows, "bar string, drink string, row_index long, price double").repartition(9)
    placed = ranking.running_offsets(df.withColumn("o", F.struct("bar", "drink", "row_index")), "o", offset_col="pos")
    got = {(r.bar, r.drink, r.row_index): r.pos for r in placed.select("bar", "drink", "row_index", "pos").collect()}
    ordered = sorted((b, d, i) for b, d, i, _ in rows)
    assert got == {k: n for n, k in enumerate(ordered)}
