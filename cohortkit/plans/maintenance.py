"""Incrementally update stored tables with late-arriving, restated and voided purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortkit.operators.corrections import (
    find_affected_customers,
    apply_changes,
    get_latest_changes,
)
from cohortkit.operators.rfm import compute_rfm
from cohortkit.operators.skew import salted_join
from cohortkit.operators.snapshots import Snapshots
from cohortkit.operators.transactions import Roles, apply_column_mapping
from cohortkit.sources.scratch import materialize, scratch_scope
from cohortkit.sources.stored import StoredTable


def get_or_create_purchase_table(
    purchases: DataFrame, path: str, key: str = "transaction_id"
) -> StoredTable:
    """Return the purchase table at `path`, creating it from `purchases` if it does not exist."""
    table = StoredTable(purchases.sparkSession, path, keys=[key])
    return table if table.exists() else table.replace(purchases)


def merge_corrections(
    table: StoredTable, corrections: DataFrame, batch_id: int | None = None
) -> StoredTable:
    """Insert, update and delete purchases in a single idempotent commit.

    The table tracks each purchase's latest `change_id`, including voids, and ignores lower ones,
    so corrections may be split across runs in any order.
    """
    (key,) = table.keys
    return table.upsert(
        get_latest_changes(corrections, key), col("is_void"), batch_id, "change_id"
    )


def get_or_create_rfm_panel(
    transactions: DataFrame, path: str, snapshots: Snapshots
) -> StoredTable:
    """Return the RFM panel at `path`, building it from `transactions` if it does not exist."""
    panel = StoredTable(transactions.sparkSession, path, keys=["customer_id"])
    return (
        panel if panel.exists() else panel.replace(compute_rfm(transactions, snapshots))
    )


@scratch_scope()
def refresh_rfm_panel(
    panel: StoredTable,
    purchases: DataFrame,
    corrections: DataFrame,
    roles: Roles,
    snapshots: Snapshots,
) -> StoredTable:
    """Recompute only the customers affected by the corrections, and upsert them in one commit.

    `purchases` are the rows that the panel was built from, and `corrections` all changes since. A
    customer's new rows do not depend on the old ones, so the refresh is safe to rerun, whether
    after an interruption or with additional corrections.
    """
    key = roles.transaction_id
    customer_col = roles.customer_id
    affected_customers = materialize(
        find_affected_customers(purchases, corrections, key, customer_col)
    )
    projected = purchases.select(*roles.columns().values())
    affected_purchases = materialize(
        salted_join(projected, affected_customers, [customer_col], "left_semi")
    )
    corrected = apply_changes(
        affected_purchases, get_latest_changes(corrections, key), key
    )

    recomputed = compute_rfm(apply_column_mapping(corrected, roles), snapshots)
    # A customer whose only purchase was voided has no new rows, so a tombstone deletes the old ones.
    tombstones = affected_customers.toDF("customer_id")
    updates = recomputed.unionByName(tombstones, allowMissingColumns=True)
    return panel.upsert(updates, delete=col("snapshot_date").isNull())
