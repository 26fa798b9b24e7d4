"""The duration model learns a dependence that exists and reports it on held-out trips."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablewright.plans import model


def test_model_beats_the_mean_on_held_out_trips(spark):
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        hour = rng.randint(0, 23)
        lon = -74.0 + rng.random() * 0.2
        # Made-up trips: rush hours and the east side take longer.
        seconds = 300 + 40 * (hour in (8, 9, 17, 18)) * 60 + int((lon + 74.0) * 10000) + rng.randint(0, 60)
        rows.append((i, rng.randint(0, 6), hour, lon, 40.75, rng.randint(1, 6), rng.randint(1, 2), seconds))
    clean = spark.createDataFrame(
        rows, "id long, weekday int, hour_of_day int, pickup_longitude double, pickup_latitude double, "
              "passenger_count long, vendor_id long, trip_duration long")
    frame = model.duration_frame(clean)
    fitted = model.fit_duration_model(frame.filter(~F.col("held_out")))
    held = model.evaluate(fitted, frame).filter(F.col("split") == "held_out").first()
    assert held.trips > 600
    assert held.rmse_log < 0.5 * held.baseline_rmse_log
    assert held.r2 > 0.7
