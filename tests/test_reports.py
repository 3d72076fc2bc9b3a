"""Edge-case tests for the reports against hand-computed results."""

from datetime import date
from random import Random

from tests.support.comparing import assert_matches_sql_definition, rows
from tests.support.tables import (
    NOW,
    add_file,
    make_adjunct,
    now_plus,
    make_asset,
    make_change,
    make_export_lines,
    make_image,
    make_metric,
    make_policy,
    make_storage_total,
)
from trueup.reports.backup import backup_comparison
from trueup.reports.consistency import adjunct_size_mismatches, orphan_adjuncts
from trueup.reports.drift import (
    drift_by_calculation_age,
    drift_signatures,
    top_drifted_spaces,
)
from trueup.reports.feed import change_feed_gaps, change_feed_lag, daily_storage_usage
from trueup.reports.misfiled import misfiled_space_totals
from trueup.reports.monitoring import (
    drift_metric_anomalies,
    drift_metric_history,
    missed_scheduled_runs,
)
from trueup.reports.quotas import quota_verdicts
from trueup.reports.storage import customer_rollup_totals


def june(day):
    return date(2025, 6, day)


def test_customer_is_in_sync_only_if_all_total_rows_match_rollup(spark, given):
    spaces = [make_storage_total(customer_id, 1, 4, None) for customer_id in (1, 2, 3)]
    totals = [
        make_storage_total(1, None, 4),
        make_storage_total(2, None, 4),
        make_storage_total(2, None, 5),
        make_storage_total(4, None),
    ]
    result_df = customer_rollup_totals(spark, given(customer_storage=spaces + totals))
    assert rows(result_df, "customer_id", "total_rows", "in_step") == [
        (1, 1, True),
        (2, 2, False),
        (3, 0, False),
    ]


def test_top_drifted_spaces_report_share_of_total_drift(spark, given):
    input_dir = given(
        customer_storage=[
            make_storage_total(2, 1, 0, 40),
            make_storage_total(3, 1, 0, 20),
        ],
        image_storage=[make_asset(1, 9, 40)],
    )
    assert rows(top_drifted_spaces(spark, input_dir, how_many=2)) == [
        (1, 9, 1, 0, 40, -40, 0.4),
        (2, 1, 2, 40, 0, 40, 0.4),
    ]


def test_drift_signatures_distinguish_missed_delete_from_missed_resize(spark, given):
    input_dir = given(
        customer_storage=[
            make_storage_total(1, 1, 1, 10, 1),
            make_storage_total(1, 2, 1, 10, 1),
        ],
        image_storage=[make_asset(1, 2, 25, 1)],
        adjuncts=[make_adjunct("1/1/deleted")],
    )
    assert rows(drift_signatures(spark, input_dir)) == [
        ("+++==", 1, 1, 10),
        ("=-===", 1, 1, 15),
    ]


def test_age_band_lower_bound_is_inclusive(spark, given):
    timestamps = [
        now_plus(days=1),
        now_plus(days=-7, microseconds=1),
        now_plus(days=-7),
        now_plus(days=-90),
        None,
    ]
    totals = [
        make_storage_total(1, 1, calculated=timestamp) for timestamp in timestamps
    ]
    result_df = drift_by_calculation_age(spark, given(customer_storage=totals))
    expected = {"week": 2, "month": 1, "older": 1, "never": 1}
    assert dict(rows(result_df, "age_band", "space_rows")) == expected


def test_quota_is_exceeded_only_above_limit(spark, given):
    sizes = {1: (100, 100), 2: (101, 100), 3: (100, 101), 4: (101, 101)}
    input_dir = given(
        storage_policies=[make_policy("default", None, 100)],
        customer_storage=[
            make_storage_total(customer_id, None, 1, size)
            for customer_id, (size, _) in sizes.items()
        ],
        image_storage=[
            make_asset(customer_id, 1, size) for customer_id, (_, size) in sizes.items()
        ],
    )
    verdicts = dict(rows(quota_verdicts(spark, input_dir), "customer_id", "verdict"))
    assert verdicts == {2: "wrongly_blocked", 3: "undetected", 4: "over"}


def test_orphan_adjunct_is_counted_while_its_space_has_assets(spark, given):
    input_dir = given(
        images=[make_image(7, 1, asset_id="7/1/a")],
        image_storage=[make_asset(7, 1), make_asset(None, None)],
        adjuncts=[
            make_adjunct(asset_id)
            for asset_id in ("7/1/a", "007/1/a", "7/2/a", "unreadable", None)
        ],
    )
    still_counted = dict(
        rows(orphan_adjuncts(spark, input_dir), "asset_id", "still_counted")
    )
    assert still_counted == {"007/1/a": True, "7/2/a": False, "unreadable": False}


def test_duplicate_adjunct_rows_count_as_one_file(spark, given):
    adjuncts = [
        make_adjunct("a", adjunct_size=5, adjunct_name=name)
        for name in (None, None, "other")
    ]
    input_dir = given(
        image_storage=[make_asset(1, 1, 0, 0, 15, asset_id="a")], adjuncts=adjuncts
    )
    assert rows(adjunct_size_mismatches(spark, input_dir)) == [
        ("a", 1, 1, 2, 15, 10, 5)
    ]


def test_misfiled_bytes_are_attributed_to_space_in_asset_id(spark, given):
    space_by_asset = {
        "1/1/right": 1,
        "01/1/padded": 1,
        "1/1/moved": 2,
        "1/1/lost": None,
        "unreadable": 2,
    }
    assets = [
        make_asset(1, space_id, 10, asset_id=asset_id)
        for asset_id, space_id in space_by_asset.items()
    ]
    result_df = misfiled_space_totals(spark, given(image_storage=assets))
    assert rows(result_df) == [(1, 1, 2, 20, 0, 0), (1, 2, 0, 0, 1, 10)]


def test_backup_comparison_ignores_new_assets_of_customers_not_in_backup(spark, given):
    customer_by_asset = {"same": 1, "added": 1, "given away": 2, "not covered": 2}
    input_dir = given(
        storage_export=make_export_lines(
            "f", "same,1,1,5,,,", "removed,1,1,3,,,", "given away,1,1,5,,,"
        ),
        image_storage=[
            make_asset(customer_id, 1, 5, asset_id=asset_id)
            for asset_id, customer_id in customer_by_asset.items()
        ],
    )
    assert rows(backup_comparison(spark, input_dir)) == [
        ("added", "only_table", 1, 5),
        ("given away", "changed", 2, 0),
        ("removed", "only_backup", 1, -3),
    ]


def test_reports_one_gap_per_missing_change(spark, given):
    size_transitions = [(None, 1), (1, 2), (3, 4), (4, None), (4, 5), (5, 6)]
    feed = [
        make_change(change_id, old, new)
        for change_id, (old, new) in enumerate(size_transitions, 1)
    ]
    input_dir = given(
        image_storage=[make_asset(1, 1, asset_id="1/1/a")],
        storage_changes=feed[::-1] * 2,
    )
    gaps_df = change_feed_gaps(spark, input_dir).drop("asset_id")
    assert rows(gaps_df) == [
        (1, "already_exists", None),
        (3, "sizes_differ", 2),
        (5, "not_there", 4),
    ]


def test_change_feed_gaps_match_sql_on_skewed_edge_case_data(spark, given):
    # Synthetic data: empty IDs, IDs differing only by case, null sizes, unknown types and duplicates.
    rng = Random(3)
    asset_ids = ["", "1/1/busy", "1/1/BUSY", *(f"1/1/{i}" for i in range(500))]
    sizes = [None, {}, {"image_size": 1}, {"thumbnail_size": 1}, {"adjunct_size": -1}]
    feed = []
    for change_id in range(-1000, 1000):
        overrides = {
            "asset_id": rng.choice(["1/1/busy", rng.choice(asset_ids)]),
            "change_type": rng.choice(
                ["insert", "update", "update", "delete", "DELETE", ""]
            ),
            "old_sizes": rng.choice(sizes),
            "new_sizes": rng.choice(sizes),
        }
        feed += [
            make_change(change_id, None, None, customer_id=None, **overrides)
        ] * rng.randint(1, 3)
    rng.shuffle(feed)
    assets = [
        make_asset(1, None, rng.choice([None, 1]), asset_id=asset_id)
        for asset_id in asset_ids[:250]
    ]
    input_dir = given(image_storage=assets, storage_changes=feed[::2])
    add_file(input_dir, "storage_changes", feed[1::2])
    assert_matches_sql_definition(
        "change_feed_gaps", change_feed_gaps(spark, input_dir), input_dir
    )


def test_change_feed_lag_deduplicates_redelivered_changes(spark, given):
    late_change = make_change(2, 1, 2, received_at=now_plus(days=1))
    feed = [
        make_change(1, None, 1, received_at=now_plus(hours=1)),
        late_change,
        late_change,
    ]
    result_df = change_feed_lag(spark, given(storage_changes=feed))
    assert rows(result_df) == [(june(1), 2, 1, 1, 0, 86_400, now_plus(days=1))]


def test_daily_usage_has_row_for_every_customer_and_feed_date(spark, given):
    input_dir = given(
        image_storage=[make_asset(1, 1, 10), make_asset(3, 1, None)],
        storage_changes=[
            make_change(1, 10, None),
            make_change(2, None, 7, now_plus(days=4), customer_id=2),
        ],
    )
    assert rows(daily_storage_usage(spark, input_dir)) == [
        (1, june(1), -1, -10, 0, 0),
        (1, june(5), 0, 0, 0, 0),
        (2, june(1), 0, 0, 0, 0),
        (2, june(5), 1, 7, 1, 7),
        (3, june(1), 0, 0, 1, 0),
        (3, june(5), 0, 0, 1, 0),
    ]


def test_weekly_average_excludes_days_without_data(spark, given):
    points = [
        (30, NOW),
        (20, NOW),
        (5, now_plus(hours=1)),
        (10, now_plus(days=6)),
        (2, now_plus(days=7)),
    ]
    history_df = drift_metric_history(
        spark, given(published_metrics=[make_metric(*p) for p in points])
    )
    assert rows(history_df.drop("database_name", "metric_name")) == [
        (june(1), 2, 30, 5, 30.0),
        (june(7), 1, 10, 10, 20.0),
        (june(8), 1, 2, 2, 6.0),
    ]


def test_missed_runs_of_stopped_job_extend_to_latest_run_of_any_job(spark, given):
    runs = [
        make_metric(0, NOW),
        make_metric(0, now_plus(days=3)),
        make_metric(0, now_plus(days=5), database="new"),
    ]
    assert rows(missed_scheduled_runs(spark, given(published_metrics=runs))) == [
        ("main", "counters", june(2), june(3), 2, False),
        ("main", "counters", june(5), june(6), 2, True),
    ]


def test_anomalies_require_high_outlier_and_minimum_series_length(spark, given):
    values = [-90, 8, 8, 8, 8, 10, 10, 10, 10, 12, 12, 12, 20, 21]
    points = [
        make_metric(value, now_plus(days=day)) for day, value in enumerate(values)
    ]
    short_series = [point | {"metric_name": "short"} for point in points[1:]]
    result_df = drift_metric_anomalies(
        spark, given(published_metrics=points + short_series)
    )
    assert rows(result_df) == [
        ("main", "SpaceTotalDelta", now_plus(days=13), 21, 10.0, 2.0, 5.5)
    ]
