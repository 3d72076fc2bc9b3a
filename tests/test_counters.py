"""Tests for counter recalculation and cleanup, with hand-computed expected results."""

import pytest

from tests.support.comparing import collect_in_order, rows
from tests.support.tables import (
    make_counter,
    make_customer_counter,
    make_image,
    make_images,
    make_space_counter,
)
from trueup.reports.counter_steps import (
    customer_counter_deletion_candidates,
    space_counter_deletion_candidates,
)
from trueup.reports.counters import unrepaired_counter_drift
from trueup.sources.store import VersionedStore


def get_latest_version(spark, output_dir):
    return VersionedStore(spark, f"{output_dir}/entity_counters").latest()


def test_unrepaired_drift_is_split_by_cause(spark, given):
    input_dir = given(
        images=make_images(1, 1, 3) + make_images(1, None, 2) + make_images(2, 1, 1),
        entity_counters=[
            make_space_counter(1, "9", 10),
            *(make_customer_counter(n, 7) for n in "123"),
        ],
    )
    assert rows(unrepaired_counter_drift(spark, input_dir)) == [
        ("1", 0, 1, 13, 5, 10, 2, True),
        ("3", 0, 3, 7, 0, 0, 0, False),
    ]


class TestCleanup:
    STALE = (
        make_space_counter(1, "2", 0),
        make_space_counter(1, "10", 0),
        make_space_counter(1, "01", 0),
        make_customer_counter("10", 0, owner=1),
        make_customer_counter("9", 0),
    )
    SPARED = (
        make_space_counter(1, "1", 0),
        make_space_counter(1, "3", 5),
        make_space_counter(1, "4", None),
        make_customer_counter("2", 0),
        make_customer_counter("nine", 0),
        make_counter("space", "2", 1, 0),
    )

    @pytest.fixture
    def input_dir(self, given):
        return given(
            images=[make_image(1, 1), make_image(2, None)],
            entity_counters=self.STALE + self.SPARED,
        )

    def test_sorts_customers_numerically_and_spaces_lexicographically(
        self, spark, input_dir
    ):
        customers_df = customer_counter_deletion_candidates(spark, input_dir)
        assert collect_in_order(customers_df, "counter_scope") == [("9",), ("10",)]
        spaces_df = space_counter_deletion_candidates(spark, input_dir)
        assert collect_in_order(spaces_df, "counter_scope") == [
            ("01",),
            ("10",),
            ("2",),
        ]
