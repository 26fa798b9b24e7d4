"""File sources and sinks round-trip through a fresh folder."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
from pyspark.sql import types as T
from tablewright.sources.warehouse import append_table, read_back, replace_table, write_csv_report


def test_tables_round_trip_by_name(spark):
    folder = tempfile.mkdtemp(prefix="tw-wh-")
    path = os.path.join(folder, "prices")
    replace_table(spark.createDataFrame([(1, 2, 3.5)], "DrinkID long, BarID long, Price double"), path,
                  ["DrinkID", "BarID", "Price"])
    # Columns in another order and case still land by name.
    append_table(spark.createDataFrame([(4.0, 7, 9)], "price double, barid long, drinkid long"), path,
                 ["DrinkID", "BarID", "Price"])
    rows = sorted(tuple(r) for r in read_back(spark, path).collect())
    assert rows == [(1, 2, 3.5), (9, 7, 4.0)]
    replace_table(spark.createDataFrame([(5, 5, 1.0)], "DrinkID long, BarID long, Price double"), path)
    assert read_back(spark, path).count() == 1

    report = os.path.join(folder, "report")
    write_csv_report(spark.createDataFrame([("FT", 3)], "s string, n long"), report,
                     ["Employment Status", "Count"], single_file=True)
    text = spark.read.option("header", True).csv(report)
    assert text.columns == ["Employment Status", "Count"] and text.first()["Count"] == "3"
