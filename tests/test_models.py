"""Tests for model holdout accuracy, determinism and absence of data leakage."""

from math import isfinite
from statistics import fmean, median

import pytest

from tests.support.comparing import run_duckdb_query, rows
from tests.support.odd_tables import EdgeCaseTableGenerator
from tests.support.tables import now_plus, make_asset, make_image, make_storage_total
from trueup.definitions import load_sql_definition
from trueup.models.drift_risk import drift_risk_model, drift_risks
from trueup.models.growth import storage_growth_forecast
from trueup.models.missing_sizes import missing_size_estimates
from trueup.sources.store import VersionedStore


def perturb_held_out_sizes(tables, owner_table):
    """Return the tables with their rows reversed and held-out image sizes overwritten.

    An asset is held out if its customer ID in ``owner_table`` is divisible by 5.
    """
    held_out_ids = {
        row["asset_id"]
        for row in tables[owner_table]
        if row["customer_id"] is not None and row["customer_id"] % 5 == 0
    }
    assets = [
        row | {"image_size": 12_345} if row["asset_id"] in held_out_ids else row
        for row in tables["image_storage"]
    ]
    return {
        name: table[::-1]
        for name, table in (tables | {"image_storage": assets}).items()
    }


class TestDriftRisk:
    def test_auc_and_calibration_on_held_out_spaces(
        self, spark, sample_dir, output_dir
    ):
        scored_df = drift_risk_model(spark, sample_dir, output_dir)
        held_out = rows(scored_df.filter("held_out"), "drifted", "risk")
        positives = [risk for label, risk in held_out if label]
        negatives = [risk for label, risk in held_out if not label]
        auc = fmean(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        mean_risk = fmean(positives + negatives)
        drift_rate = len(positives) / len(held_out)
        assert len(held_out) >= 100
        assert auc >= 0.65
        assert mean_risk == pytest.approx(drift_rate, abs=0.15)
        [reported] = rows(
            VersionedStore(spark, f"{output_dir}/drift_risk_model")
            .latest()
            .read("quality")
        )
        assert reported == pytest.approx((len(held_out), auc, mean_risk, drift_rate))

    @pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
    def test_assigns_label_and_probability_to_every_stored_space(
        self, request, spark, tables
    ):
        input_dir = request.getfixturevalue(tables)
        labels = run_duckdb_query(
            f"""SELECT customer_id, space_id, customer_id % 5 = 0,
                size_delta <> 0 OR count_delta <> 0
            FROM ({load_sql_definition("space_drift")})
            SEMI JOIN customer_storage USING (customer_id, space_id)
            ORDER BY ALL""",
            input_dir,
        )
        scored_rows = rows(drift_risk_model(spark, input_dir))
        assert [row[:4] for row in scored_rows] == [
            tuple(row.values()) for row in labels.to_pylist()
        ]
        assert all(0 <= row[4] <= 1 for row in scored_rows)

    def test_risk_is_independent_of_held_out_facts_and_row_order(self, spark, given):
        tables = EdgeCaseTableGenerator(seed=3).rows()
        baseline, perturbed = (
            rows(
                drift_risk_model(spark, given(**variant)),
                "customer_id",
                "space_id",
                "risk",
            )
            for variant in (tables, perturb_held_out_sizes(tables, "image_storage"))
        )
        assert baseline == perturbed

    def test_saved_model_scores_without_fact_data(self, spark, given, output_dir):
        spaces = [
            make_storage_total(1, space, space + 1, calculated=now_plus(days=-space))
            for space in range(20)
        ]
        training_scores_df = drift_risk_model(
            spark, given(customer_storage=spaces), output_dir
        )
        scored_df = drift_risks(spark, given(customer_storage=spaces[:5]), output_dir)
        assert rows(scored_df) == rows(training_scores_df, *scored_df.columns)[:5]


class TestMissingSizes:
    def test_median_relative_error_on_held_out_images(
        self, spark, sample_dir, output_dir
    ):
        images_with_dimensions = run_duckdb_query(
            "SELECT asset_id FROM images WHERE width > 0 AND height > 0", sample_dir
        )
        ids_with_dimensions = set(images_with_dimensions["asset_id"].to_pylist())
        estimates = rows(missing_size_estimates(spark, sample_dir, output_dir))
        errors = [
            abs(estimate - size) / size
            for asset_id, role, size, estimate in estimates
            if role == "held_out" and size > 0 and asset_id in ids_with_dimensions
        ]
        assert len(errors) >= 100
        assert median(errors) <= 0.3
        latest_version = VersionedStore(
            spark, f"{output_dir}/missing_size_estimates"
        ).latest()
        [reported] = rows(latest_version.read("quality"))
        assert reported == pytest.approx((len(errors), median(errors)), abs=0.01)

    def test_estimates_missing_sizes_from_media_type_and_pixel_count(
        self, spark, given, output_dir
    ):
        def make_image_row(asset_id, customer_id, media_type, width):
            return make_image(
                customer_id,
                1,
                asset_id=asset_id,
                media_type=media_type,
                width=width,
                height=10,
            )

        input_dir = given(
            images=[
                make_image_row("a learnt", None, "image/png", 10),
                make_image_row("b held out", 5, "image/png", 10),
                make_image_row("c negative", 1, "IMAGE/PNG", 20),
                make_image_row("d new type", 1, "image/other", 30),
                make_image_row("e stub", 1, None, None),
            ],
            image_storage=[
                make_asset(1, 1, size, asset_id=asset_id)
                for asset_id, size in [
                    ("a learnt", 300),
                    ("b held out", 9),
                    ("c negative", -1),
                ]
            ],
        )
        estimates = rows(missing_size_estimates(spark, input_dir, output_dir))
        assert [
            (role, size, round(estimate)) for _, role, size, estimate in estimates
        ] == [
            ("training", 300, 300),
            ("held_out", 9, 300),
            ("unmeasured", None, 600),
            ("unmeasured", None, 900),
            ("unmeasured", None, 0),
        ]
        latest_version = VersionedStore(
            spark, f"{output_dir}/missing_size_estimates"
        ).latest()
        assert rows(latest_version.read("unmeasured_bytes")) == [(1, 1, 3, 1500)]

    def test_estimates_are_independent_of_held_out_sizes_and_row_order(
        self, spark, given
    ):
        tables = EdgeCaseTableGenerator(seed=3).rows()
        baseline, perturbed = (
            rows(
                missing_size_estimates(spark, given(**variant)),
                "asset_id",
                "estimated_size",
            )
            for variant in (tables, perturb_held_out_sizes(tables, "images"))
        )
        assert baseline == perturbed
        assert len(baseline) == len(tables["images"])
        assert all(isfinite(estimate) and estimate >= 0 for _, estimate in baseline)

    def test_estimates_are_zero_without_training_data(self, spark, given):
        result_df = missing_size_estimates(
            spark, given(images=[make_image(1, 1, width=5, height=5)])
        )
        assert rows(result_df, "estimated_size") == [(0.0,)]


def test_forecast_extrapolates_linear_growth_and_excludes_old_assets_from_slope(
    spark, given
):
    asset_specs = [(1, 15 + 30 * month, 100) for month in range(12)] + [
        (2, 900, 2**62),
        (3, -1, 5),
    ]
    input_dir = given(
        images=[
            make_image(9, 1, asset_id=str(age), created_at=now_plus(days=-age))
            for _, age, _ in asset_specs
        ],
        image_storage=[
            make_asset(customer_id, 1, size, asset_id=str(age))
            for customer_id, age, size in asset_specs
        ],
    )
    forecast_df = storage_growth_forecast(spark, input_dir)
    assert rows(forecast_df) == [(1, 1200, 100.0, 1500.0), (2, 2**62, 0.0, 2.0**62)]
