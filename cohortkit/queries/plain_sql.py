"""Shared SQL fragments for the DuckDB reference queries that define the expected results.

They are deliberately naive, using range joins and whole-table windows, and share no logic with
the operators. Each function that builds a relation returns a parenthesised subquery.
"""

from cohortkit.operators.snapshots import Calendar, Snapshots


def dated_purchases_sql(table: str) -> str:
    return f"""(
    SELECT *, purchase_date::TIMESTAMP AS ts, total_amount::DECIMAL(38, 4) AS amount
    FROM {table} WHERE customer_id IS NOT NULL)"""


PURCHASES = dated_purchases_sql("purchases")

PAYMENTS = """(
    SELECT *, transaction_date AS ts, transaction_amount::DECIMAL(38, 4) AS amount
    FROM channel_transactions WHERE customer_id IS NOT NULL)"""

BAND = """CASE WHEN score <= 0.11::DOUBLE THEN 'Low' WHEN score <= 0.12::DOUBLE THEN 'Medium'
    WHEN score > 0.12::DOUBLE THEN 'High' END"""

BANDS = "(SELECT unnest(['Low', 'Medium', 'High']) AS band)"


def days(start: str, end: str) -> str:
    return f"((epoch_us({end}::TIMESTAMP) - epoch_us({start}::TIMESTAMP)) // 86400000000)::INT"


def total(condition: str = "true") -> str:
    return f"coalesce(sum(amount) FILTER ({condition}), 0)"


def calendar(snapshots: Snapshots) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in Calendar(snapshots))
    return f"(SELECT unnest([{date_literals}]) AS snapshot_date)"


def measures(
    source: str, snapshots: Snapshots, lookback_days: int | None = None
) -> str:
    lookback_filter = (
        f"AND ts > snapshot_date - {lookback_days}" if lookback_days else ""
    )
    return f"""(
    SELECT customer_id, snapshot_date, {days("max(ts)", "snapshot_date")} AS recency,
        count(transaction_id) AS frequency, {total()} AS monetary
    FROM {source} JOIN {calendar(snapshots)} ON ts < snapshot_date {lookback_filter}
    GROUP BY customer_id, snapshot_date)"""


def rfm_scores_sql(
    source: str, snapshots: Snapshots, lookback_days: int | None = None
) -> str:
    def rank_sql(metric: str) -> str:
        window_spec = f"PARTITION BY snapshot_date ORDER BY {metric}, customer_id"
        return f"row_number() OVER ({window_spec}) AS {metric}_rank"

    def quintile_sql(metric: str) -> str:
        return f"greatest(1, ceil(5 * ({metric}_rank - 1) / greatest(n - 1, 1)))::INT"

    return f"""(
    SELECT *, 6 - {quintile_sql("recency")} AS r_score, {quintile_sql("frequency")} AS f_score,
        {quintile_sql("monetary")} AS m_score, concat(r_score, f_score, m_score) AS rfm_score,
        r_score + f_score + m_score AS rfm_score_int,
        CASE 10 * r_score + f_score
            WHEN 55 THEN 'Champions' WHEN 54 THEN 'Loyal Customers'
            WHEN 45 THEN 'Potential Loyalists' WHEN 53 THEN 'New or Returning Customers'
            WHEN 33 THEN 'Promising' WHEN 22 THEN 'Needs Attention' ELSE 'Others' END AS segment
    FROM (
        SELECT *, {rank_sql("recency")}, {rank_sql("frequency")}, {rank_sql("monetary")},
            count(*) OVER (PARTITION BY snapshot_date) AS n
        FROM {measures(source, snapshots, lookback_days)}))"""


def attributes(source: str) -> str:
    return f"""(
    SELECT customer_id, gender, age, province FROM {source}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS FIRST,
        transaction_id DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST,
        province DESC NULLS LAST) = 1)"""


def outcomes_sql(source: str, snapshots: Snapshots, horizon_days: int = 392) -> str:
    in_horizon = f"ts > snapshot_date AND ts <= snapshot_date + {horizon_days}"
    return f"""(
    SELECT customer_id, snapshot_date, (count(*) FILTER ({in_horizon}) > 0)::INT AS target,
        {total(in_horizon)} AS subsequent_purchases
    FROM {source}, {calendar(snapshots)} GROUP BY customer_id, snapshot_date)"""


def model_inputs_sql(snapshots: Snapshots, source: str = PURCHASES) -> str:
    return f"""(
    SELECT customer_id, snapshot_date, recency, frequency, monetary::DOUBLE AS monetary,
        gender, age, province, rfm_score_int
    FROM {rfm_scores_sql(source, snapshots)} JOIN {attributes(source)} USING (customer_id))"""


def training_rows_sql(snapshots: Snapshots) -> str:
    return f"""(
    SELECT * REPLACE (subsequent_purchases::DOUBLE AS subsequent_purchases)
    FROM {model_inputs_sql(snapshots)}
    JOIN {outcomes_sql(PURCHASES, snapshots)} USING (customer_id, snapshot_date))"""


def saved_model_scores_sql(snapshots: Snapshots, source: str = PURCHASES) -> str:
    def encoding_sql(feature: str) -> str:
        lookup = f"SELECT encoded FROM encoder_levels WHERE feature = '{feature}' AND level_kind ="
        return f"""CASE WHEN {feature} IS NULL THEN ({lookup} 'missing')
            ELSE coalesce(({lookup} 'seen' AND category = {feature}), ({lookup} 'unseen')) END"""

    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT customer_id, snapshot_date, recency, frequency, monetary,
            {encoding_sql("gender")} AS gender_encoded, age,
            {encoding_sql("province")} AS province_encoded, rfm_score_int
        FROM {model_inputs_sql(snapshots, source)}),
    walk AS (
        SELECT inputs.*, node_id FROM inputs, model_nodes WHERE is_root
        UNION ALL
        SELECT * EXCLUDE (seen, threshold, yes_id, no_id, missing_id),
            CASE WHEN seen IS NULL THEN missing_id WHEN seen < threshold THEN yes_id ELSE no_id END
        FROM (
            SELECT walk.* EXCLUDE (node_id), threshold, yes_id, no_id, missing_id,
                CASE feature WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency
                    WHEN 'monetary' THEN monetary WHEN 'gender' THEN gender_encoded
                    WHEN 'age' THEN age WHEN 'province' THEN province_encoded
                    WHEN 'rfm_score_int' THEN rfm_score_int END AS seen
            FROM walk JOIN model_nodes USING (node_id) WHERE NOT is_leaf))
    SELECT *, {BAND} AS band FROM (
        SELECT walk.* EXCLUDE (node_id), 1 / (1 + exp(-sum(leaf_value))) AS score
        FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf GROUP BY ALL))"""
