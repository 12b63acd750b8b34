"""Skew handling for hot keys, such as a shared guest account with a third of all purchases."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cohortkit.functions.columns import get_column_type
from cohortkit.session import get_group_row_limit, get_shuffle_partitions
from cohortkit.sources.scratch import materialize

DataFrameTransform = Callable[[DataFrame], DataFrame]

MAX_HOT_KEYS = 1_000
MAX_BROADCAST_ROWS = 200_000
_SAMPLED_ROWS_AT_LIMIT = 100
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task. Falsy if there are none.

    `matches` is a predicate for rows with a hot key. It applies to any table with the key columns.
    """

    matches: Column
    largest_group: int

    def __bool__(self) -> bool:
        return self.largest_group > 0

    def route(
        self, df: DataFrame, ordinary: DataFrameTransform, hot: DataFrameTransform
    ) -> DataFrame:
        """Apply `hot` to rows with hot keys and `ordinary` to the rest, then union the results.

        The two transforms must be logically equivalent.
        """
        if not self:
            return ordinary(df)
        return ordinary(df.filter(~self.matches)).unionByName(
            hot(df.filter(self.matches))
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect keys that exceed the group row limit by sampling the key columns.

    Detection only selects between two exact strategies, so a misclassified key affects performance
    but not correctness. Any key outside the top `MAX_HOT_KEYS` has under 0.1% of the rows.
    """
    row_limit = get_group_row_limit(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / row_limit)
    key_hash = xxhash64(*[col(key).try_cast(get_column_type(df, key)) for key in keys])
    sampled_counts = dict(
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(col("count") > row_limit * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    largest_group = round(max(sampled_counts.values(), default=0) / fraction)
    return HotKeys(key_hash.isin(list(sampled_counts)), largest_group)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed table to a lookup table of any size, salting hot keys across multiple tasks.

    Only the lookup rows for hot keys are replicated. The salt is derived from the input partition
    id, so it can distribute even duplicate rows and is stable across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as '{how}' would"
        )
    if hot is None:
        hot = find_hot_keys(facts, keys)
    if not hot:
        return facts.join(lookup, list(keys), how)

    spark = facts.sparkSession
    num_salts = min(
        math.ceil(hot.largest_group / get_group_row_limit(spark)),
        get_shuffle_partitions(spark),
    )
    salts_per_key = when(hot.matches, num_salts).otherwise(1)
    salted_facts = facts.withColumn(_SALT, spark_partition_id() % salts_per_key)
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, lookup_rows: int
) -> DataFrame:
    """Broadcast join a narrow lookup table if its row count allows, otherwise use a salted join."""
    if lookup_rows <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def filter_by_keys(
    facts: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of `facts` whose key is in `keys_df`, or is not in it with 'left_anti'.

    Small key sets are broadcast to avoid shuffling `facts`.
    """
    distinct_keys = materialize(keys_df.select(*keys).distinct())
    return lookup_join(facts, distinct_keys, keys, how, distinct_keys.count())


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before a step that is expensive relative to its input size.

    Adaptive query execution would otherwise coalesce the small input into a few overloaded tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
