"""Forecasts, spikes, the risk model, clusters and communities against brute-force versions."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from assayqc.functions.columns import plate_id
from assayqc.plans import metrics, models
from assayqc.sources.tables import read_table
from tests.conftest import folder

SMALL = folder("sf0.001")


def _tables(spark, *names, tables=SMALL):
    return [read_table(spark, tables, n) for n in names]


def test_forecast_matches_least_squares(spark):
    plate, master, site = _tables(spark, "plate_activity", "instrument_master", "site")
    history = defaultdict(list)
    for r in models.monthly_model_site_rates(plate, master, site).collect():
        history[(r["instrument_model"], r["supplier_site_name"])].append(
            (r["month"].year * 12 + r["month"].month, r["percentage"]))
    got = {(r["instrument_model"], r["supplier_site_name"]): r for r in
           models.error_rate_forecast(plate, master, site).collect()}
    assert set(got) == set(history)
    upcoming = max(t for points in history.values() for t, _ in points) + 1
    for key, points in history.items():
        points.sort()
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points])
        expected = np.polyval(np.polyfit(t, y, 1), upcoming) if len(points) > 1 else y[-1]
        assert got[key]["forecast_percentage"] == pytest.approx(min(100.0, max(0.0, expected)), abs=1e-6)


def test_spikes_match_a_direct_scan(spark):
    (plate,) = _tables(spark, "plate_activity")
    series = defaultdict(list)
    for r in metrics.daily_instrument_series(plate).collect():
        series[r["instrument_id"]].append((r["day"], r["error_wells"]))
    expected = set()
    for inst, days in series.items():
        days.sort()
        for i, (day, x) in enumerate(days):
            base = [v for _, v in days[max(0, i - models.BASELINE_DAYS):i]]
            if len(base) < models.MIN_BASELINE_DAYS or x < models.MIN_SPIKE_ERRORS:
                continue
            mean, std = float(np.mean(base)), float(np.std(base))
            z = (x - mean) / std if std > 0 else (float("inf") if x > mean else 0.0)
            if z >= models.SPIKE_Z:
                expected.add((inst, day))
    got = {(r["instrument_id"], r["day"]) for r in models.error_spike_detection(plate).collect()}
    assert got == expected


def test_risk_model_beats_chance_on_held_out_plates(spark):
    tables = _tables(spark, "plate_activity", "instrument_master", "site", "test_type", tables=folder("sf0.01"))
    scored = models.plate_error_risk_model(*tables)
    test = scored.where("split = 'test'").withColumnRenamed("error_probability", "rawPrediction")
    assert test.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
    assert auc > 0.55
    assert scored.count() == scored.select("plate_id").distinct().count()


def test_clusters_cover_every_erroring_instrument(spark):
    (plate,) = _tables(spark, "plate_activity")
    rows = models.instrument_error_profile_clusters(plate).collect()
    erroring = {r[0] for r in plate.where("error_count > 0 AND error_type_id IS NOT NULL")
                .select("instrument_id").distinct().collect()}
    assert sorted(r["instrument_id"] for r in rows) == sorted(erroring)
    assert {r["cluster"] for r in rows} <= set(range(models.DEFAULT_CLUSTERS))


def _assert_stable(labels, edges):
    """No code has more weight with another community than with its own."""
    votes = defaultdict(lambda: defaultdict(int))
    for a, b, w in edges:
        votes[a][labels[b]] += round(w * 1e9)
        votes[b][labels[a]] += round(w * 1e9)
    assert all(max(v.values()) == v[labels[code]] for code, v in votes.items())


def test_communities_are_stable(spark):
    (lists,) = _tables(spark, "list_activity", tables=folder("sf0.01"))
    edges = [(r["code_a"], r["code_b"], r["w"]) for r in models.code_edges(lists).collect()]
    nodes = {r[0] for r in lists.selectExpr("explode(array_distinct(filter(transform(split(error_code_list, ',', -1), "
                                            "x -> trim(x)), x -> length(x) > 0)))").distinct().collect()}
    got = {r["error_type_id"]: r["community"] for r in models.error_code_communities(lists).collect()}
    assert set(got) == nodes
    _assert_stable(got, edges)


def test_communities_settle_where_labels_could_swing(spark):
    edges = [("0", "1", 1.0), ("0", "2", .25), ("0", "4", .25), ("0", "5", .5), ("1", "3", 1.0), ("1", "4", 1.0),
             ("1", "6", 1.0), ("2", "5", .5), ("2", "6", 1.0), ("3", "5", .5), ("4", "5", .75)]
    codes = spark.createDataFrame([(str(i),) for i in range(8)], "code string")
    labels = {r.code: r.label for r in models.settle_communities(
        codes, spark.createDataFrame(edges, "code_a string, code_b string, w double")).collect()}
    assert len(labels) == 8 and labels["7"] == "7"
    _assert_stable(labels, edges)


def test_every_plate_is_scored_and_every_forecast_is_for_next_month(spark):
    plate, instruments, sites, kinds = _tables(spark, "plate_activity", "instrument_master", "site", "test_type",
                                               tables=folder("sf0.01"))
    plates = plate.select(plate_id()).distinct().count()
    assert models.plate_features(plate, instruments, sites, kinds).select("plate_id").distinct().count() == plates
    months = {r.forecast_month.isoformat() for r in models.error_rate_forecast(plate, instruments, sites).collect()}
    assert months == {"2025-01-01"}


def test_a_chain_of_instruments_is_one_component(spark):
    rows = [(f"I{i:03d}", f"S{(i * 7 + k * 7) % 2107:04d}") for i in range(300) for k in (0, 1)]
    frame = spark.createDataFrame(rows, "instrument_id string, supplier_site_id string")
    got = metrics.instrument_site_components(spark, frame).collect()
    assert len(got) == 300 and {r.component_instruments for r in got} == {300}
