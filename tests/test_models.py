"""Tests for model accuracy on held-out data and for data leakage into training."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from fieldpost.definitions import load_sql_definition
from fieldpost.plans import models
from fieldpost.plans.models.demand import forecast_total
from fieldpost.plans.models.outliers import rank_reps
from fieldpost.plans.models.return_risk import ReturnRiskModel, build_request_features
from fieldpost.plans.models.transit_time import (
    TransitTimeModel,
    build_shipment_features,
)
from fieldpost.sources.tables import read_dated_lines
from tests.support import (
    assert_matches_sql,
    make_lines_df,
    with_row_ids,
    query_duckdb,
    collect_sorted_rows,
    write_tables,
)

DATED_LINES_SQL = f"({load_sql_definition('dated_lines')})"


def history(tmp_path, holdout_status):
    """Write training lines with slow, often returned postal shipments, plus holdout lines with ``holdout_status``."""
    training_lines = [
        {
            "request_id": f"old {n}",
            "transporter": ("Post", "air ")[n % 2],
            "status": "Return" if n % 4 == 0 or n == 1 else "Delivered",
            "request_date": "2024-06-01",
            "dispatch_date": "2024-06-01",
            "delivery_date": ("2024-06-09", "2024-06-02")[n % 2],
        }
        for n in range(200)
    ]
    outcome = {
        "status": holdout_status,
        "delivery_date": "2024-12-30" if holdout_status == "Delivered" else None,
    }
    holdout_lines = [
        {
            "request_id": f"new {n}",
            "transporter": name,
            "request_date": "2024-11-01",
            "dispatch_date": "2024-11-01",
            **outcome,
        }
        for n, name in enumerate(["POST", "Air", "unseen", None])
    ]
    return write_tables(
        tmp_path / holdout_status,
        request_lines=with_row_ids(training_lines + holdout_lines),
    )


def test_return_risk_auc_and_calibration_on_holdout(spark, tables, run):
    scored_df = models.return_risk_model(spark, tables, run)
    holdout_sql = f"""
        SELECT request_id, min(request_date) AS request_date,
               CASE WHEN bool_or(status = 'Return') THEN true
                    WHEN bool_or(status = 'Delivered') THEN false END AS returned
        FROM {DATED_LINES_SQL} WHERE request_id IS NOT NULL GROUP BY 1 HAVING min(request_date) >= DATE '2024-11-01'"""
    assert_matches_sql(scored_df.drop("risk"), tables, holdout_sql)
    rows = scored_df.collect()
    returned_risks, delivered_risks = (
        np.array([row.risk for row in rows if row.returned is outcome])
        for outcome in (True, False)
    )
    assert all(0 < row.risk < 1 for row in rows)
    assert (np.sign(returned_risks[:, None] - delivered_risks).mean() + 1) / 2 > 0.6
    assert np.concatenate([returned_risks, delivered_risks]).mean() == pytest.approx(
        len(returned_risks) / (len(returned_risks) + len(delivered_risks)), abs=0.04
    )


def test_return_risk_model_has_no_label_leakage_and_can_be_reloaded(
    spark, tmp_path, run
):
    scores = collect_sorted_rows(
        models.return_risk_model(spark, history(tmp_path, "Return"), run),
        "request_id",
        "risk",
    )
    tables = history(tmp_path, "Delivered")
    assert (
        collect_sorted_rows(
            models.return_risk_model(spark, tables, run), "request_id", "risk"
        )
        == scores
    )
    loaded_model = ReturnRiskModel.load(spark, f"{run.out}/models/return_risk")
    rescored_df = loaded_model.score(
        build_request_features(read_dated_lines(spark, tables, run))
    )
    assert collect_sorted_rows(rescored_df, "request_id", "risk")[:4] == scores
    post_risk, air_risk, unseen_risk, missing_risk = (risk for _, risk in scores)
    assert post_risk > unseen_risk == missing_risk > air_risk


def test_transit_time_model_beats_median_baseline_on_holdout(spark, tables, run):
    predictions_df = models.transit_time_model(spark, tables, run)
    lines_sql = f"""(
        SELECT *, if(status = 'Delivered' AND delivery_date - dispatch_date BETWEEN 0 AND 60,
                     delivery_date - dispatch_date, NULL)::INT AS actual_days FROM {DATED_LINES_SQL})"""
    holdout_sql = f"SELECT row_id, dispatch_date, actual_days FROM {lines_sql} WHERE dispatch_date >= DATE '2024-11-01'"
    assert_matches_sql(predictions_df.drop("predicted_days"), tables, holdout_sql)
    median_sql = f"SELECT median(actual_days) FROM {lines_sql} WHERE delivery_date < DATE '2024-11-01'"
    median = query_duckdb(tables, median_sql)[0][0].as_py()
    actual, predicted = np.array(
        collect_sorted_rows(predictions_df.dropna(), "actual_days", "predicted_days")
    ).T
    assert np.abs(actual - predicted).mean() < 0.7 * np.abs(actual - median).mean()


def test_transit_time_model_has_no_label_leakage_and_can_be_reloaded(
    spark, tmp_path, run
):
    predictions = collect_sorted_rows(
        models.transit_time_model(spark, history(tmp_path, "Return"), run),
        "row_id",
        "predicted_days",
    )
    tables = history(tmp_path, "Delivered")
    assert (
        collect_sorted_rows(
            models.transit_time_model(spark, tables, run), "row_id", "predicted_days"
        )
        == predictions
    )
    loaded_model = TransitTimeModel.load(spark, f"{run.out}/models/transit_time")
    rescored_df = loaded_model.predict(
        build_shipment_features(read_dated_lines(spark, tables, run))
    )
    assert (
        collect_sorted_rows(rescored_df, "row_id", "predicted_days")[-4:] == predictions
    )
    assert [days for _, days in predictions] == [8, 1, 1, 1]


def test_models_handle_empty_training_set(spark, tmp_path, run):
    line = {
        "request_id": "R",
        "item_code": "I",
        "quantity": 1,
        "request_date": "2025-01-01",
        "dispatch_date": "2025-01-01",
    }
    tables = write_tables(tmp_path / "in", request_lines=with_row_ids([line]))
    assert collect_sorted_rows(
        models.return_risk_model(spark, tables, run), "risk"
    ) == [(0.5,)]
    assert collect_sorted_rows(
        models.transit_time_model(spark, tables, run), "predicted_days"
    ) == [(0.0,)]
    assert models.item_demand_forecast(spark, tables, run).isEmpty()


def test_demand_forecast_beats_naive_baseline(spark, large_tables):
    sql = f"""SELECT item_code, date_trunc('week', request_date)::DATE, sum(quantity)::BIGINT FROM {DATED_LINES_SQL}
              WHERE quantity > 0 AND item_code IS NOT NULL AND request_date IS NOT NULL GROUP BY ALL"""
    units = {
        (item, week): total
        for item, week, total in map(
            dict.values, query_duckdb(large_tables, sql).to_pylist()
        )
    }
    weeks = [date(2024, 12, 23) + timedelta(weeks=offset) for offset in range(4)]
    items = sorted({item for item, week in units if week < weeks[0]})
    rows = collect_sorted_rows(models.item_demand_forecast(spark, large_tables))
    assert [row[:3] for row in rows] == [
        (item, week, units.get((item, week), 0)) for item in items for week in weeks
    ]
    actual, forecast, baseline = np.array(
        [(*row[2:], units.get((row[0], date(2024, 12, 16)), 0)) for row in rows]
    ).T
    assert forecast.min() >= 0
    assert np.abs(actual - forecast).sum() < 0.85 * np.abs(actual - baseline).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_holdout_lines_do_not_affect_forecast(spark, tmp_path):
    def run_forecast(holdout_units):
        units_by_date = {
            "2024-12-09": 10,
            "2024-12-22": 10,
            "2024-12-23": holdout_units,
        }
        lines = [
            {"item_code": "I", "request_date": day, "quantity": units}
            for day, units in units_by_date.items()
        ]
        tables = write_tables(
            tmp_path / str(holdout_units), request_lines=with_row_ids(lines)
        )
        return [
            row.forecast_units
            for row in models.item_demand_forecast(spark, tables).collect()
        ]

    assert run_forecast(1) == run_forecast(1000) == pytest.approx([10] * 4)


def test_forecast_total_fits_trend_and_seasonality_despite_sparse_leading_weeks():
    weeks = np.arange(50)
    series = 1000 + 5 * weeks + 100 * np.sin(2 * np.pi * weeks / 9)
    assert forecast_total(np.concatenate([[0, 3, 0], series[:46]]), 4) == pytest.approx(
        series[46:]
    )


@pytest.mark.parametrize("spike_at", [10, 44, 45])
def test_forecast_total_is_robust_to_single_week_spike(spike_at):
    totals = np.random.default_rng(0).normal(1000, 30, 46)
    totals[spike_at] = 10_000
    assert forecast_total(totals, 4) == pytest.approx([1000] * 4, rel=0.05)


def test_forecast_uses_full_history(spark, tmp_path):
    assert forecast_total(np.array([1020.0] + [1000] * 150), 1) != forecast_total(
        np.array([980.0] + [1000] * 150), 1
    )
    week_starts = [
        date(2024, 12, 16) - timedelta(weeks=offset) for offset in range(160)
    ]
    lines = [
        {"item_code": "new", "request_date": str(week_start), "quantity": 9}
        for week_start in week_starts
    ]
    lines[-1]["item_code"] = "old"
    forecast_df = models.item_demand_forecast(
        spark, write_tables(tmp_path, request_lines=with_row_ids(lines))
    )
    units = dict(collect_sorted_rows(forecast_df, "item_code", "forecast_units"))
    assert 0 < units["old"] < 0.1 and units["old"] + units["new"] == pytest.approx(9)


def test_injected_outliers_rank_first_with_expected_signal(spark):
    rng = random.Random(2)

    def generate_requests(rep, n_requests, n_doctors=50, return_rate=0.1, division=1):
        for number in range(n_requests):
            status = "Return" if rng.random() < return_rate else "Delivered"
            keys = {
                "division_code": division,
                "rep_code": rep,
                "request_id": f"{rep}-{number}",
            }
            yield {
                **keys,
                "doctor_code": str(rng.randrange(n_doctors)),
                "status": status,
            }

    inliers = [
        line
        for rep in range(10, 50)
        for line in generate_requests(rep, rng.randrange(10, 30))
    ]
    high_volume_division = [
        line
        for rep in range(50, 55)
        for line in generate_requests(rep, 300, division=2)
    ]
    outliers = [
        *generate_requests(1, 300),
        *generate_requests(2, 25, n_doctors=1),
        *generate_requests(3, 25, return_rate=0.9),
        *generate_requests(4, 1, 1, 1.0),
    ]
    ranked_df = rank_reps(
        make_lines_df(spark, *inliers, *high_volume_division, *outliers, *outliers, {})
    )
    unusual_df = ranked_df.filter("is_unusual")
    assert collect_sorted_rows(unusual_df, "rep_code", "main_signal") == [
        (1, "volume"),
        (2, "concentration"),
        (3, "returns"),
    ]
    assert collect_sorted_rows(unusual_df, "position") == [(1,), (2,), (3,)]
    assert ranked_df.count() == 49


def test_small_fraction_of_reps_are_outliers_by_phone_activity_only(
    spark, large_tables
):
    reps = models.unusual_phone_activity(spark, large_tables).collect()
    assert len({(rep.division_code, rep.rep_code) for rep in reps}) == len(reps)
    phone_only_outliers = [
        rep for rep in reps if rep.is_unusual and (rep.reported_score or 0) < 3.5
    ]
    assert 0 < len(phone_only_outliers) < 0.05 * len(reps)
    assert {rep.main_signal for rep in phone_only_outliers} == {
        "volume",
        "concentration",
        "returns",
    }
