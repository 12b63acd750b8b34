"""Recurring pipeline that ingests delivered files, applies corrections and rescores customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortkit.functions.dates import DateLike
from cohortkit.modeling.propensity import PropensityModel
from cohortkit.operators.rfm import MEASURES, PANEL_KEY
from cohortkit.operators.skew import filter_by_keys
from cohortkit.operators.transactions import apply_column_mapping
from cohortkit.plans.ingestion import ingest_purchase_files
from cohortkit.plans.maintenance import merge_corrections, get_or_create_purchase_table
from cohortkit.plans.scoring import score_customers
from cohortkit.sources.deliveries import SOURCE_URI_COL
from cohortkit.sources.retail import COLUMN_MAPPINGS
from cohortkit.sources.scratch import scratch_scope
from cohortkit.sources.stored import SnapshotTable, StoredTable


@scratch_scope()
def update_purchases(
    original: DataFrame, deliveries_path: str, corrections: DataFrame, path: str
) -> StoredTable:
    """Append new files to the table `<path>/purchases` and merge the corrections.

    The table is initialized from `original`, and quarantined lines are kept in `<path>/deliveries`.
    Each step is a single idempotent commit, so an interrupted run can be retried, and files and
    corrections may be split across runs in any order.
    """
    spark = original.sparkSession
    initial_df = original.withColumn(SOURCE_URI_COL, lit(None).cast("string"))
    table = get_or_create_purchase_table(initial_df, f"{path}/purchases")
    loaded = ingest_purchase_files(
        spark, deliveries_path, f"{path}/deliveries", only_new=True
    )
    accepted_df = loaded.table.read("accepted").withColumnRenamed(
        "amount", "total_amount"
    )
    table.append(
        filter_by_keys(accepted_df, table.read(), [SOURCE_URI_COL], "left_anti")
    )
    return merge_corrections(
        table, corrections.withColumn(SOURCE_URI_COL, lit(None).cast("string"))
    )


@scratch_scope()
def load_and_rescore(
    original: DataFrame,
    deliveries_path: str,
    corrections: DataFrame,
    model: PropensityModel,
    snapshot: DateLike,
    path: str,
) -> DataFrame:
    """Run `update_purchases`, then rescore every customer and write the table `<path>/scores`.

    `previous_band` is the band computed from the `original` purchases alone at the same snapshot.
    A customer with history on only one side of the full outer join has nulls on the other.
    """
    purchases = update_purchases(original, deliveries_path, corrections, path).read()
    current_scores, previous_scores = (
        score_customers(
            apply_column_mapping(df, COLUMN_MAPPINGS["purchases"]), model, snapshot
        )
        for df in (purchases, original)
    )
    comparison = current_scores.select(
        *PANEL_KEY, *MEASURES, "rfm_score_int", "score", "band"
    ).join(
        previous_scores.select(*PANEL_KEY, col("band").alias("previous_band")),
        list(PANEL_KEY),
        "full",
    )
    scores_table = SnapshotTable(original.sparkSession, f"{path}/scores")
    return scores_table.write(comparison, snapshot).read(snapshot)
