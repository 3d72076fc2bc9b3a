"""Alert on changes that take a customer over its storage quota.

Which change crosses the quota depends on all earlier changes, and those may arrive days late. The
stream therefore stores change history in ``ledger`` and current usage per customer in ``accounts``.
Each batch rolls usage back to before the customer's earliest incoming change, replays the ledger
from there, and updates the alerts. Changes that arrive in order are processed only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.joins import semi_join, lookup_join, filter_from_min
from trueup.operators.ordered import with_running_total
from trueup.operators.totals import union_all
from trueup.plans.assets import placed
from trueup.plans.feed import net_effect
from trueup.plans.measures import total_rows
from trueup.sources.parts import PartitionOverwrite
from trueup.sources.schemas import (
    CUSTOMER_STORAGE,
    IMAGE_STORAGE,
    LONG,
    STORAGE_CHANGES,
    STORAGE_POLICIES,
    TIME,
    Table,
    struct,
)
from trueup.sources.store import Transaction
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import (
    AffectedPartitions,
    day_partition,
    hash_partition,
    upsert,
)

ACCOUNTS = Table(
    "accounts", struct(customer_id=LONG, limit_bytes=LONG, used_bytes=LONG)
)
LEDGER = Table(
    "ledger", struct(change_id=LONG, customer_id=LONG, changed_at=TIME, net_bytes=LONG)
)

ALERTS = Table(
    "alerts",
    struct(
        change_id=LONG,
        customer_id=LONG,
        changed_at=TIME,
        limit_bytes=LONG,
        bytes_before=LONG,
        bytes_after=LONG,
    ),
)

_CUSTOMER_KEY = ["customer_id"]


def _open(
    draft: Transaction, assets: DataFrame, stored: DataFrame, policies: DataFrame
) -> None:
    """Initialize an account for each customer with a quota, using the lowest if several apply."""
    limits = lookup_join(total_rows(stored), policies, ["storage_policy"], "inner")
    accounts = (
        union_all(
            limits.select("customer_id", "max_image_bytes"),
            placed(assets).select("customer_id", "image_size"),
        )
        .groupBy("customer_id")
        .agg(
            F.min("max_image_bytes").alias("limit_bytes"),
            F.zeroifnull(F.sum("image_size")).alias("used_bytes"),
        )
        .filter(F.isnotnull("limit_bytes"))
    )
    draft.write(
        accounts=PartitionOverwrite(accounts, hash_partition(draft, *_CUSTOMER_KEY))
    )


def _changes_to_replay(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming changes and each customer's subsequent ledger entries, deduplicated."""
    change_id = F.col("change_id")
    min_ids = incoming.groupBy("customer_id").agg(F.min(change_id).alias("earliest"))
    recent_entries = filter_from_min(ledger, incoming, "change_id")
    replay_entries = lookup_join(
        recent_entries, min_ids, _CUSTOMER_KEY, "inner"
    ).filter(change_id >= F.col("earliest"))
    return (
        union_all(replay_entries.withColumn("is_known", F.lit(True)), incoming)
        .groupBy(*LEDGER.columns)
        .agg((F.count("is_known") == 0).alias("is_new"))
    )


def _find_quota_crossings(
    replay_changes: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    bytes_after = F.col("running_total")
    limit_bytes = F.col("limit_bytes")
    bytes_before = bytes_after - F.col("net_bytes")
    return (
        with_running_total(
            replay_changes,
            _CUSTOMER_KEY,
            "change_id",
            "net_bytes",
            opening=opening_balances,
        )
        .filter((bytes_before <= limit_bytes) & (limit_bytes < bytes_after))
        .withColumns({"bytes_before": bytes_before, "bytes_after": bytes_after})
        .select(*ALERTS.columns)
    )


def _apply_batch(draft: Transaction, changes: DataFrame) -> None:
    account_partitions = AffectedPartitions.of(
        draft, ACCOUNTS, hash_partition(draft, *_CUSTOMER_KEY), changes
    )
    accounts = account_partitions.rows
    replay_changes = draft.scratch.keep(
        _changes_to_replay(
            draft.read_or_empty(LEDGER), semi_join(changes, accounts, _CUSTOMER_KEY)
        )
    )
    is_new = F.col("is_new")
    net_bytes = F.col("net_bytes")
    used_bytes = F.col("used_bytes")
    usage_deltas = replay_changes.groupBy("customer_id").agg(
        F.sum(F.when(is_new, net_bytes).otherwise(0)).alias("new_bytes"),
        F.sum(F.when(is_new, 0).otherwise(net_bytes)).alias("known_bytes"),
    )
    balances = accounts.join(usage_deltas, _CUSTOMER_KEY, "left").select(
        "customer_id",
        "limit_bytes",
        (used_bytes + F.zeroifnull("new_bytes")).alias("used_bytes"),
        (used_bytes - F.col("known_bytes")).alias("running_total"),
    )
    alerts = draft.scratch.keep(_find_quota_crossings(replay_changes, balances))
    day = day_partition("changed_at")
    ledger_partitions = AffectedPartitions.of(
        draft, LEDGER, day, replay_changes.filter(is_new)
    )
    draft.write(
        accounts=account_partitions.replaced_by(balances),
        ledger=ledger_partitions.replaced_by(
            union_all(ledger_partitions.rows, replay_changes.filter(is_new))
        ),
        alerts=upsert(
            draft,
            ALERTS.name,
            day,
            alerts,
            ["change_id"],
            replay_changes.filter(~is_new),
        ),
    )


def stream_quota_crossings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
) -> DataFrame:
    """Emit an alert for each change that takes a customer's image bytes from within to over quota.

    A customer that starts over quota triggers no alerts until its usage is back within the limit.
    """
    run = StreamRun("stream_quota_crossings", spark, input_dir, output_dir, pace)
    changes = (
        placed(run.stream(STORAGE_CHANGES))
        .withColumn("net_bytes", net_effect("image_size"))
        .filter(F.col("net_bytes") != 0)
        .select(*LEDGER.columns)
    )
    run.start_from(_open, IMAGE_STORAGE, CUSTOMER_STORAGE, STORAGE_POLICIES)
    return run.follow(changes, _apply_batch).read_or_empty(ALERTS)
