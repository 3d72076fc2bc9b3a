"""Incrementally update storage totals by applying each change feed event exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.joins import lookup_join
from trueup.operators.reconcile import prefix_columns, roll_up
from trueup.operators.totals import ones_column, union_all, sum_by_key, sum_columns
from trueup.plans.assets import placed
from trueup.plans.feed import net_effect
from trueup.plans.measures import (
    ASSET_MEASURES,
    DEFAULT_POLICY,
    MEASURES,
    is_space_row,
    space_rows,
    to_table_columns,
    total_rows,
)
from trueup.sources.parts import PartitionOverwrite
from trueup.sources.schemas import CUSTOMER_STORAGE, SPACE_KEY, STORAGE_CHANGES
from trueup.sources.store import Transaction
from trueup.streaming.deliveries import deduplicate_across_batches
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import AffectedPartitions, hash_partition

_CUSTOMER_KEY = ["customer_id"]
_SUM_COLUMNS = (*MEASURES, "changes_applied")


def _aggregate_by_space(spaces: DataFrame) -> DataFrame:
    """Sum the rows of each space. Changed spaces without a policy get the default policy."""
    has_changed = F.sum("changes_applied") > 0
    policy = F.coalesce(F.min("storage_policy"), F.when(has_changed, DEFAULT_POLICY))
    return spaces.groupBy(*SPACE_KEY).agg(
        *sum_columns(_SUM_COLUMNS),
        policy.alias("storage_policy"),
        F.max("last_calculated").alias("last_calculated"),
    )


def _open(draft: Transaction, stored: DataFrame) -> None:
    """Initialize the state table, rolling up each customer total from its spaces.

    A total row with no spaces keeps a null ``changes_applied``.
    """
    stored = stored.withColumn(
        "changes_applied", F.when(is_space_row(), F.lit(0).cast("bigint"))
    )
    spaces = space_rows(stored)
    rows = union_all(
        _aggregate_by_space(spaces),
        roll_up(total_rows(stored), spaces, "customer_id", _SUM_COLUMNS),
    )
    initial_state = to_table_columns(rows, "changes_applied")
    draft.write(
        customer_storage=PartitionOverwrite(
            initial_state, hash_partition(draft, *SPACE_KEY)
        )
    )


def _apply_deltas_to_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add space deltas to customer totals. A total that gets its first space restarts from zero."""
    customer_deltas = prefix_columns(
        sum_by_key(_CUSTOMER_KEY, deltas.drop("space_id")), "moved", _SUM_COLUMNS
    )
    has_spaces = F.isnotnull("changes_applied")
    base_totals = {
        name: F.zeroifnull(F.when(has_spaces, F.col(name))) for name in _SUM_COLUMNS
    }
    return lookup_join(totals, customer_deltas, _CUSTOMER_KEY).withColumns(
        {
            name: F.coalesce(base_totals[name] + F.col(f"moved_{name}"), name)
            for name in _SUM_COLUMNS
        }
    )


def _apply_batch(draft: Transaction, effects: DataFrame) -> None:
    deltas = deduplicate_across_batches(draft, effects).drop("changed_at")
    affected_keys = union_all(deltas.select(*SPACE_KEY), deltas.select(*_CUSTOMER_KEY))
    affected = AffectedPartitions.of(
        draft, CUSTOMER_STORAGE, hash_partition(draft, *SPACE_KEY), affected_keys
    )
    spaces = _aggregate_by_space(union_all(space_rows(affected.rows), deltas))
    rows = union_all(spaces, _apply_deltas_to_totals(total_rows(affected.rows), deltas))
    draft.write(
        customer_storage=affected.replaced_by(to_table_columns(rows, "changes_applied"))
    )


def stream_storage_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
) -> DataFrame:
    """Apply each change to its space's stored totals and return the changed spaces.

    In every commit, each total row that has spaces equals their sum. Existing drift in the stored
    space rows is not corrected, so this reduces the need for recalculations but cannot replace them.
    """
    run = StreamRun("stream_storage_totals", spark, input_dir, output_dir, pace)
    effects = placed(run.stream(STORAGE_CHANGES)).select(
        "change_id",
        "changed_at",
        *SPACE_KEY,
        *map(net_effect, ASSET_MEASURES),
        F.lit(0).alias("adjunct_count"),
        ones_column("changes_applied"),
    )
    run.start_from(_open, CUSTOMER_STORAGE)
    spaces = space_rows(run.follow(effects, _apply_batch).read(CUSTOMER_STORAGE.name))
    changed_spaces = spaces.filter(F.col("changes_applied") > 0)
    return to_table_columns(
        changed_spaces.select(*SPACE_KEY, *ASSET_MEASURES, "changes_applied"),
        "changes_applied",
    )
