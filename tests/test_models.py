"""Evaluate the ML jobs against held-out data and simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import numpy as np
import pytest

from rosterflow.plans.models.field_classes import personal_data_classifier
from rosterflow.plans.models.nationality import nationality_imputation
from rosterflow.plans.models.regions import fit_centroids, user_regions
from rosterflow.plans.models.volume import message_volume_forecast
from tests.builders import (
    ABSENT,
    START,
    at,
    make_df,
    make_message,
    make_profile,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    collect_sorted,
)

HOUR = 3600
TEST_PERIOD = (datetime(2023, 12, 18) - START).total_seconds()
FORECAST_WEEK = (datetime(2023, 12, 25) - START).total_seconds()


@pytest.fixture(params=["sf0.001", "sf0.01"])
def real_data(request, data_root) -> str:
    return str(data_root / request.param)


def test_nationality_imputation_meets_country_only_baseline(spark, data):
    predictions = nationality_imputation(spark, data).collect()
    profiles = run_reference_sql(data, "nationality_roles").fetchall()
    assert_same_rows(
        [row[:4] for row in predictions],
        [row[:4] for row in profiles if row[2] != "train"],
    )

    train_counts = defaultdict(Counter)
    for _, _, split, nat, country in profiles:
        train_counts[country][nat] += split == "train"
    mode_by_country = {
        country: min(+counts, key=lambda nat: (-counts[nat], nat), default=None)
        for country, counts in train_counts.items()
    }
    held_out = [
        (nat, country) for _, _, split, nat, country in profiles if split == "test"
    ]
    baseline_hits = [
        country is not None and mode_by_country[country] == nat
        for nat, country in held_out
    ]
    correct_count = sum(row.predicted_nat == row.actual_nat for row in predictions)
    assert correct_count >= sum(baseline_hits) - 0.02 * len(baseline_hits)
    train_labels = {nat for counts in train_counts.values() for nat in +counts}
    assert all(
        row.predicted_nat in train_labels and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_other_features_refine_prediction_and_handle_missing_country(
    spark, tmp_path, either_join
):
    minority_features = {
        "location__state": "Eastmark",
        "location__city": "Tarn",
        "name__last": "Lindqvist",
    }
    train_profiles = [make_profile(nat="XA")] * 60 + [
        make_profile(nat="XB", **minority_features)
    ] * 40
    inference_profiles = [
        make_profile(nat="never seen in training"),
        make_profile(nat=ABSENT, **minority_features),
        make_profile(nat=None, location__country=None, **minority_features),
        make_profile(nat=None, name={}, location={}),
    ]
    rows = [
        make_message(offset, profile, 0)
        for offset, profile in enumerate(train_profiles, start=10)
    ]
    rows += [
        make_message(offset, profile, TEST_PERIOD)
        for offset, profile in enumerate(inference_profiles)
    ]
    predictions_df = nationality_imputation(
        spark, write_tables(tmp_path, profile_messages=rows)
    )
    assert collect_sorted(predictions_df, "msg_offset", "predicted_nat") == list(
        enumerate(["XA", "XB", "XB", "XA"])
    )


def test_predictions_are_null_without_training_data(spark, tmp_path):
    fetch = {"fetch_id": 1, "fetched_at": at(0), "profile": {"nat": "XA", "email": ""}}
    data_dir = write_tables(
        tmp_path,
        profile_messages=[make_message(1, make_profile(), TEST_PERIOD)],
        fetched_users=[fetch],
    )
    assert collect_sorted(nationality_imputation(spark, data_dir)) == [
        (0, 1, "test", "XA", None, None)
    ]
    assert collect_sorted(personal_data_classifier(spark, data_dir)) == [
        ("nat", 1, None, None, None)
    ]


def test_field_classification_agrees_with_processing_register(spark, real_data):
    fields = {
        row.field_path: row
        for row in personal_data_classifier(spark, real_data).collect()
    }
    registered = [row for row in fields.values() if row.registered_class]
    assert sum(
        row.predicted_class == row.registered_class for row in registered
    ) >= 0.85 * len(registered)
    assert len(fields) == 34 and all(0 < row.vote_share <= 1 for row in fields.values())
    unregistered = {
        path: fields[path][2:4] for path in ("picture.medium", "login.sha1")
    }
    assert unregistered == {
        "picture.medium": (None, "image"),
        "login.sha1": (None, "credential"),
    }


def test_long_values_with_same_pattern_are_classified_by_content(spark, tmp_path):
    city, surname = "T" + "o" * 60, "S" + "u" * 60
    classes = {"location.city": "address", "name.last": "name"}
    register = [
        {
            "entry_id": entry_id,
            "dataset": "profile_messages",
            "field_path": path,
            "data_class": data_class,
        }
        for entry_id, (path, data_class) in enumerate(classes.items())
    ]
    data_dir = write_tables(
        tmp_path,
        processing_register=register,
        profile_messages=[
            make_message(1, make_profile(location__city=city, name__last=surname))
        ],
        fetched_users=[
            {
                "fetch_id": 1,
                "fetched_at": at(0),
                "profile": {"phone": city, "cell": surname},
            }
        ],
    )
    actual = collect_sorted(
        personal_data_classifier(spark, data_dir), "field_path", "predicted_class"
    )
    assert actual == [("cell", "name"), ("phone", "address")]


def test_dense_area_is_split_by_exact_coordinates_despite_many_sparse_points(spark):
    dense_points = [(0.01, 0.01), (0.09, 0.09)]
    sparse_points = [
        (row / 10, column / 10) for row in range(-7, 8) for column in range(-7, 8)
    ]
    centroids = fit_centroids(
        make_df(
            spark,
            "latitude double, longitude double",
            dense_points * 200_000 + sparse_points,
        ),
        regions=2,
    )
    assert np.array(centroids) == pytest.approx(np.array(dense_points), abs=0.005)


def test_region_clustering_converges_and_beats_longitude_baseline(spark, real_data):
    result_df = user_regions(spark, real_data)
    assert_matches_sql(
        result_df.select("email", "latitude", "longitude"), real_data, "located_users"
    )
    rows = np.array(result_df.drop("email").collect())
    points = rows[:, :2]
    regions = rows[:, 2]
    assigned_centroids = rows[:, 3:]
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == 8 and set(regions) == set(range(8))

    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.allclose(
        squared_distances, ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    for mask in (regions == region for region in range(8)):
        assert (
            np.linalg.norm(
                points[mask].mean(axis=0) - assigned_centroids[mask], axis=1
            ).max()
            <= 1
        )
    longitude_bands = np.array_split(points[points[:, 1].argsort()], 8)
    assert squared_distances.sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in longitude_bands
    )


@pytest.mark.parametrize(
    ("places", "regions"), [(1, 1), (3, 3), (8, 8), (9, 8), (40, 8)]
)
def test_region_count_is_capped_by_distinct_locations(spark, tmp_path, places, regions):
    profiles = (
        make_profile(
            email=f"user{n}", location__coordinates__latitude=f"10.{n % places:04d}"
        )
        for n in range(80)
    )
    data_dir = write_tables(
        tmp_path,
        profile_messages=[
            make_message(offset, profile) for offset, profile in enumerate(profiles)
        ],
    )
    assert {row.region_id for row in user_regions(spark, data_dir).collect()} == set(
        range(regions)
    )


def compute_rmse(forecast: list) -> tuple[float, float]:
    """Return the RMSE of the forecast and of the previous-week baseline."""
    actual = [row.actual for row in forecast]
    return tuple(
        math.dist(actual, [row[name] for row in forecast]) / 168**0.5
        for name in ("predicted", "week_before")
    )


def test_forecast_beats_previous_week_baseline(spark, real_data):
    forecast_df = message_volume_forecast(spark, real_data)
    assert_matches_sql(forecast_df.drop("predicted"), real_data, "hourly_volumes")
    rows = forecast_df.collect()
    forecast_rmse, baseline_rmse = compute_rmse(rows)
    assert forecast_rmse < baseline_rmse and all(
        0 <= row.predicted < math.inf for row in rows
    )


def test_forecast_learns_trend_and_weekly_seasonality_without_leakage(spark, tmp_path):
    rng = Random(4)
    event_times = [
        FORECAST_WEEK + hour * HOUR
        for hour in range(-5 * 168, 168)
        for _ in range(
            int(
                (hour // 168 + 8) * (12 if hour % 168 == 50 else 1 + hour % 24 / 12)
                + rng.random()
            )
        )
    ]
    # Include an outlier timestamp from a producer whose clock is decades off.
    rows = [
        make_message(offset, None, seconds)
        for offset, seconds in enumerate([-(10**9), *event_times])
    ]
    forecast_df = message_volume_forecast(
        spark, write_tables(tmp_path / "all", profile_messages=rows)
    )
    forecast_rmse, baseline_rmse = compute_rmse(forecast_df.collect())
    assert forecast_rmse < baseline_rmse / 2

    history_dir = write_tables(
        tmp_path / "past",
        profile_messages=[row for row in rows if row["msg_ts"] < at(FORECAST_WEEK)],
    )
    columns = ("hour_start", "predicted")
    assert_same_rows(
        collect_sorted(forecast_df, *columns),
        collect_sorted(message_volume_forecast(spark, history_dir), *columns),
    )
