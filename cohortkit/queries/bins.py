"""Reusable quantile bins for recency, frequency and monetary value."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.modeling.binner import QuantileBinner
from cohortkit.operators import quantiles
from cohortkit.operators.rfm import MEASURES, compute_rfm
from cohortkit.queries.plain_sql import PURCHASES, measures
from cohortkit.queries.settings import SCORING_SNAPSHOT, SEGMENT_SNAPSHOT
from cohortkit.sources.retail import purchases, read_table
from cohortkit.sources.scratch import new_scratch_path

BINS = 5

_AFFILIATE_VALUES_SQL = """(
    SELECT member_id, measure, try_cast(trim(written) AS DOUBLE) AS x
    FROM affiliate_measures UNPIVOT (written FOR measure IN (recency, frequency, monetary))
    WHERE written SIMILAR TO ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'
        AND isfinite(x))"""


def _customer_values_sql(snapshot) -> str:
    return f"""(
    SELECT customer_id, unnest(['recency', 'frequency', 'monetary']) AS measure,
        unnest([recency::DOUBLE, frequency::DOUBLE, monetary::DOUBLE]) AS x
    FROM {measures(PURCHASES, snapshot)})"""


def _edges_sql(values_sql: str) -> str:
    return f"""(
    SELECT measure, (row_number() OVER (PARTITION BY measure ORDER BY q) - 1)::INT AS edge_no,
        CASE q WHEN max(q) OVER (PARTITION BY measure) THEN highest
            WHEN min(q) OVER (PARTITION BY measure) THEN lowest ELSE q END AS edge
    FROM (
        SELECT DISTINCT measure, lowest, highest, round(unnest(qs), 8) AS q FROM (
            SELECT measure, min(x) AS lowest, max(x) AS highest,
                quantile_cont(x, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS qs
            FROM {values_sql} GROUP BY measure)))"""


def _bins_sql(values_sql: str, edges_sql: str, key_col: str) -> str:
    return f"""(
    SELECT {key_col}, 6 - max(bin) FILTER (measure = 'recency') AS recency_bin,
        max(bin) FILTER (measure = 'frequency') AS frequency_bin,
        max(bin) FILTER (measure = 'monetary') AS monetary_bin
    FROM (
        SELECT {key_col}, measure, greatest(1, count(*) FILTER (edge < x))::INT AS bin
        FROM {values_sql} JOIN {edges_sql} USING (measure) GROUP BY {key_col}, measure, x
        HAVING count(*) > 1 AND x BETWEEN min(edge) AND max(edge))
    GROUP BY {key_col})"""


def rfm_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantile edges of the affiliate's measures, which arrive as uncleaned strings."""
    return quantiles.compute_bin_edges(
        read_table(spark, data_dir, "affiliate_measures"), MEASURES, BINS
    )


RFM_BIN_EDGES_SQL = f"SELECT * FROM {_edges_sql(_AFFILIATE_VALUES_SQL)}"


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the affiliate's measures in a single pass."""
    affiliate_df = read_table(spark, data_dir, "affiliate_measures")
    return quantiles.approx_quantiles(affiliate_df, MEASURES, BINS)


def rfm_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each affiliate member's three RFM bins, using edges fitted on all members."""
    affiliate_df = read_table(spark, data_dir, "affiliate_measures")
    binner = QuantileBinner(BINS).fit(affiliate_df)
    binner.save(spark, new_scratch_path(spark, "edges.json"))
    return binner.transform(affiliate_df).drop(*MEASURES)


RFM_BINS_SQL = f"""
    SELECT member_id, recency_bin, frequency_bin, monetary_bin FROM affiliate_measures
    LEFT JOIN {_bins_sql(_AFFILIATE_VALUES_SQL, _edges_sql(_AFFILIATE_VALUES_SQL), "member_id")}
    USING (member_id)"""


def rfm_bins_reapplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers using the saved edges from an earlier snapshot."""
    transactions = purchases(spark, data_dir)
    path = new_scratch_path(spark, "edges.json")
    QuantileBinner(BINS).fit(compute_rfm(transactions, SCORING_SNAPSHOT)).save(
        spark, path
    )
    return QuantileBinner.load(spark, path).transform(
        compute_rfm(transactions, SEGMENT_SNAPSHOT)
    )


_EARLIER_EDGES_SQL = _edges_sql(_customer_values_sql(SCORING_SNAPSHOT))

RFM_BINS_REAPPLIED_SQL = f"""
    SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM {measures(PURCHASES, SEGMENT_SNAPSHOT)}
    LEFT JOIN {_bins_sql(_customer_values_sql(SEGMENT_SNAPSHOT), _EARLIER_EDGES_SQL, "customer_id")}
    USING (customer_id)"""
