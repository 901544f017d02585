"""Join helpers for nullable or skewed join keys.

Broadcast hints are only applied after checking the row count. Without a hint, Spark broadcasts a side if it
is small enough, and otherwise splits skewed partitions at runtime.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This many narrow rows (a few numbers or one address each) take tens of megabytes as a hash table.
MAX_BROADCAST_ROWS = 500_000
# A set of ids is covered by at most about 2 ** _RANGE_BITS range predicates.
_RANGE_BITS = 5


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup`, which has one row per key, using null-safe equality.

    Spark's skew join optimization needs a dedicated shuffle on both sides, which a plain join lacks when
    `lookup` was just aggregated by the join keys. A null-safe join always has both shuffles.
    """
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_conditions = [F.equal_null(name, alias) for name, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def split_by_keys(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with and without a matching key in `lookup`. If `lookup` is small, `df` is not shuffled."""
    keys = lookup.select(*join_keys)
    return lookup_join(df, keys, join_keys, "left_semi"), lookup_join(
        df, keys, join_keys, "left_anti"
    )


class KeySet:
    """The keys of an incremental batch, used to filter large tables.

    `keys` is read several times and is broadcast if small enough, to avoid a shuffle. If the first column is a
    bigint id, range predicates covering its values are pushed down to the scan for Parquet data skipping.
    """

    def __init__(self, keys: DataFrame):
        key_column, data_type = keys.dtypes[0]
        self._in_ranges = "true"
        if data_type == "bigint":
            key_count, min_id, max_id = keys.selectExpr(
                "count(*)", f"min({key_column})", f"max({key_column})"
            ).first()
            shift = max(0, ((max_id or 0) - (min_id or 0)).bit_length() - _RANGE_BITS)
            buckets = (
                keys.dropna(subset=key_column)
                .groupBy(F.shiftright(key_column, shift))
                .agg(F.min(key_column), F.max(key_column))
            )
            range_predicates = (
                f"{key_column} >= {low}L AND {key_column} <= {high}L"
                for _, low, high in buckets.collect()
            )
            self._in_ranges = " OR ".join(("false", *range_predicates))
        else:
            key_count = keys.count()
        self._keys = F.broadcast(keys) if key_count <= MAX_BROADCAST_ROWS else keys

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in this set."""
        return df.filter(self._in_ranges).join(
            self._keys, self._keys.columns, "left_semi"
        )
