"""Queries for ingesting and exporting transactions and for maintaining the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortkit.operators import transactions
from cohortkit.plans import ingestion, maintenance
from cohortkit.queries import plain_sql, settings
from cohortkit.sources import csv_files, deliveries
from cohortkit.sources.retail import (
    COLUMN_MAPPINGS,
    SCHEMAS,
    read_card_payments,
    purchases,
    read_table,
)
from cohortkit.sources.scratch import new_scratch_path

_CANONICAL_COLUMNS = list(transactions.Roles().columns())

PARSED_LINES_SQL = """
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
                FOR cell IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            END AS cells
        FROM purchase_file_lines),
    headers AS (
        SELECT file_name, cells AS header, coalesce(
            list_has_all(cells, ['CustomerID', 'TransactionID', 'PurchaseDate', 'TotalAmount'])
            AND list_unique([coalesce(cell, '') FOR cell IN cells]) = len(cells), false)
            AS header_ok
        FROM split WHERE line_no = 1),
    texts AS (
        SELECT file_name, raw_line, header_ok, len(cells) = len(header) AS well_shaped,
            [cells[list_position(header, title)] FOR title IN ['TransactionID', 'CustomerID',
                'ProductID', 'PurchaseDate', 'Quantity', 'PricePerUnit', 'Age', 'Gender',
                'Province', 'TotalAmount']] AS t
        FROM headers LEFT JOIN (FROM split WHERE line_no > 1 AND raw_line <> '') USING (file_name))
    SELECT file_name,
        if(t[1] SIMILAR TO '-?[0-9]+', try_cast(t[1] AS BIGINT), NULL) AS transaction_id,
        t[2] AS customer_id, t[3] AS product_id,
        if(t[4] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND t[4] >= '0001',
            try_cast(t[4] AS DATE), NULL) AS purchase_date,
        if(t[5] SIMILAR TO '-?[0-9]+', try_cast(t[5] AS INT), NULL) AS quantity,
        if(t[6] SIMILAR TO '-?[0-9]+([.][0-9]+)?' AND isfinite(try_cast(t[6] AS DOUBLE)),
            try_cast(t[6] AS DOUBLE), NULL) AS price_per_unit,
        if(t[7] SIMILAR TO '-?[0-9]+', try_cast(t[7] AS INT), NULL) AS age,
        t[8] AS gender, t[9] AS province,
        if(t[10] SIMILAR TO '-?[0-9]+([.][0-9]+)?' AND isfinite(try_cast(t[10] AS DOUBLE)),
            try_cast(t[10] AS DOUBLE), NULL) AS amount,
        raw_line, header_ok,
        CASE WHEN raw_line IS NULL THEN NULL
            WHEN NOT header_ok THEN 'bad_header'
            WHEN well_shaped IS NOT TRUE THEN 'bad_shape'
            WHEN t[4] IS NOT NULL AND purchase_date IS NULL THEN 'bad_date'
            WHEN list_count([t[1], t[5], t[6], t[7], t[10]])
                > list_count([transaction_id, quantity, price_per_unit, age, amount])
                THEN 'bad_number'
            ELSE 'accepted' END AS verdict
    FROM texts"""


def audit_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file would pass a strict load, with error counts by type."""
    lines_df = read_table(spark, data_dir, "purchase_file_lines")
    return deliveries.audit_lines(lines_df, deliveries.purchase_schema())


AUDIT_PURCHASE_FILES_SQL = f"""
    SELECT file_name, header_ok, count(verdict) AS data_lines,
        count(*) FILTER (verdict = 'bad_header') AS bad_header,
        count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
        count(*) FILTER (verdict = 'bad_date') AS bad_date,
        count(*) FILTER (verdict = 'bad_number') AS bad_number,
        count(*) FILTER (verdict = 'accepted') AS accepted,
        header_ok AND accepted = data_lines AS loadable
    FROM ({PARSED_LINES_SQL}) GROUP BY file_name, header_ok"""


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the card payments to CSV and read them back."""
    path = new_scratch_path(spark, "export")
    csv_files.export_csv(
        read_table(spark, data_dir, "channel_transactions"), path, replace=True
    )
    return csv_files.read_export(spark, path, SCHEMAS["channel_transactions"])


EXPORT_TRANSACTIONS_CSV_SQL = """
    SELECT nullif(customer_id, '') AS customer_id, nullif(transaction_id, '') AS transaction_id,
        transaction_date, transaction_amount, nullif(product_category, '') AS product_category,
        age, nullif(province, '') AS province, nullif(gender, '') AS gender,
        nullif(payment_method, '') AS payment_method,
        nullif(purchase_channel, '') AS purchase_channel, nullif(store, '') AS store
    FROM channel_transactions"""


def unify_transaction_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union point-of-sale purchases, card payments, orders and purchase events into one table."""
    tables = {name: read_table(spark, data_dir, name) for name in COLUMN_MAPPINGS}
    tables["events"] = tables["events"].filter(col("event_type") == "purchase")
    return transactions.union_sources(
        {name: (tables[name], COLUMN_MAPPINGS[name]) for name in COLUMN_MAPPINGS}
    )


UNIFY_TRANSACTION_SOURCES_SQL = """
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM (
        SELECT 'purchases' AS source_name, customer_id, transaction_id::VARCHAR AS transaction_id,
            purchase_date::TIMESTAMP AS transaction_date, total_amount AS amount FROM purchases
        UNION ALL SELECT 'channel_transactions', customer_id, transaction_id, transaction_date,
            transaction_amount FROM channel_transactions
        UNION ALL SELECT 'orders', o_custkey::VARCHAR, o_orderkey::VARCHAR, o_orderdate,
            o_totalprice FROM orders
        UNION ALL SELECT 'events', user_id::VARCHAR, event_id::VARCHAR, ts, value
            FROM events WHERE event_type = 'purchase')"""


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's row count, date range and unusable rows, to help choose snapshot dates."""
    return transactions.profile_transactions(
        unify_transaction_sources(spark, data_dir), ["source_name"]
    )


TRANSACTION_PROFILE_SQL = f"""
    SELECT source_name, count(*) AS row_count, min(transaction_date) AS first_date,
        max(transaction_date) AS last_date,
        count(*) FILTER (customer_id IS NULL OR transaction_date IS NULL) AS unusable_rows
    FROM ({UNIFY_TRANSACTION_SOURCES_SQL}) GROUP BY source_name"""

_PAYMENTS_WHERE = """
    SELECT customer_id, transaction_id, transaction_date, transaction_amount AS amount
    FROM channel_transactions WHERE"""


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card payments in the one-year lookback window, to trace a score to its source rows."""
    in_window = transactions.in_lookback(settings.REVIEW_SNAPSHOT, settings.YEAR_DAYS)
    return (
        read_card_payments(spark, data_dir)
        .filter(in_window)
        .select(*_CANONICAL_COLUMNS)
    )


LOOKBACK_FILTER_SQL = f"""{_PAYMENTS_WHERE}
    transaction_date > DATE '2023-08-01' AND transaction_date < DATE '2024-07-31'"""


def lookahead_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card payments in the four-week repurchase window, to trace a label to its source rows."""
    in_window = transactions.in_lookahead(
        settings.REVIEW_SNAPSHOT, settings.SHORT_HORIZON_DAYS
    )
    return (
        read_card_payments(spark, data_dir)
        .filter(in_window)
        .select(*_CANONICAL_COLUMNS)
    )


LOOKAHEAD_FILTER_SQL = f"""{_PAYMENTS_WHERE}
    transaction_date > DATE '2024-07-31' AND transaction_date <= DATE '2024-08-28'"""


def cutoff_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card payments made at or before the churn cutoff."""
    filtered_df = transactions.filter_to_cutoff(
        read_card_payments(spark, data_dir), settings.CHURN_CUTOFF
    )
    return filtered_df.select(*_CANONICAL_COLUMNS)


CUTOFF_FILTER_SQL = f"{_PAYMENTS_WHERE} transaction_date <= DATE '2025-07-01'"

_PROFILES_SQL = """(
    SELECT *, if(recorded_at SIMILAR TO '([0-9]{2}-){2}[0-9]{4} [0-9]{2}(:[0-5][0-9]){2}',
        try_strptime(recorded_at, '%m-%d-%Y %H:%M:%S'), NULL) AS parsed
    FROM profile_exports)"""


def latest_exported_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest exported demographics, parsing month-first timestamps strictly."""
    exports_df = read_table(spark, data_dir, "profile_exports")
    return ingestion.get_latest_profiles(
        exports_df, new_scratch_path(spark, "quarantine")
    )


LATEST_EXPORTED_PROFILE_SQL = f"""
    SELECT customer_id, parsed AS recorded_at, gender, age, province FROM {_PROFILES_SQL} AS p
    WHERE customer_id IS NOT NULL AND (p.recorded_at IS NULL OR parsed IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY parsed DESC NULLS FIRST, export_id DESC) = 1"""


def unreadable_profile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile exports quarantined for unparseable timestamps, to be corrected upstream."""
    return ingestion.find_unparseable_profiles(
        read_table(spark, data_dir, "profile_exports")
    )


UNREADABLE_PROFILE_EXPORTS_SQL = f"""
    SELECT * EXCLUDE (parsed) FROM {_PROFILES_SQL} WHERE recorded_at IS NOT NULL AND parsed IS NULL"""


def merge_purchase_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored purchase table after upserting late and restated rows and deleting voided ones."""
    purchases_df = read_table(spark, data_dir, "purchases")
    table = maintenance.get_or_create_purchase_table(
        purchases_df, new_scratch_path(spark, "purchases")
    )
    corrections_df = read_table(spark, data_dir, "purchase_corrections")
    return maintenance.merge_corrections(table, corrections_df).read()


MERGE_PURCHASE_CORRECTIONS_SQL = """
    SELECT * FROM purchases
    WHERE transaction_id NOT IN (SELECT transaction_id FROM purchase_corrections)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, is_void) FROM purchase_corrections
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
        AND NOT is_void"""


def refresh_rfm_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored RFM panel, recomputing only customers affected by corrections."""
    path = new_scratch_path(spark, "rfm_panel")
    return maintenance.refresh_rfm_panel(
        maintenance.get_or_create_rfm_panel(
            purchases(spark, data_dir), path, settings.BIWEEKLY_SNAPSHOTS
        ),
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "purchase_corrections"),
        COLUMN_MAPPINGS["purchases"],
        settings.BIWEEKLY_SNAPSHOTS,
    ).read()


_CORRECTED_PURCHASES_SQL = plain_sql.dated_purchases_sql(
    f"({MERGE_PURCHASE_CORRECTIONS_SQL})"
)

REFRESH_RFM_PANEL_SQL = f"""
    SELECT * REPLACE (monetary::DOUBLE AS monetary)
    FROM {plain_sql.measures(_CORRECTED_PURCHASES_SQL, settings.BIWEEKLY_SNAPSHOTS)}"""
