"""Left joins to lookup tables that handle data skew from hot or null join keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loanloom.frames import unused_column_name

HOT_KEY_THRESHOLD = 0.01
_SAMPLE_FRACTION = 0.02
_SALT = "_salt"

MAX_BROADCAST_KEYS = 100_000
PREFILTER_SLOTS = 2**21


def find_hot_keys(df: DataFrame, join_key: str) -> list:
    """Sample the key column and return up to 100 keys with a frequency above 1%. May include false positives.

    Hot keys only affect how rows are partitioned, never the join result.
    """
    return (
        df.select(join_key)
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
        .freqItems([join_key], HOT_KEY_THRESHOLD)
        .first()[0]
    )


def prune_lookup_table(
    lookup_table: DataFrame, df: DataFrame, join_key: str
) -> DataFrame:
    """Filter ``lookup_table`` to the keys in ``df``, or return it unchanged if ``df`` is too large to broadcast.

    For small batches, the broadcast semi-join avoids shuffling the full lookup table.
    """
    if df.count() > MAX_BROADCAST_KEYS:
        return lookup_table
    return lookup_table.join(broadcast(df.select(join_key)), join_key, "left_semi")


def prefilter_by_key_hash(
    lookup_table: DataFrame, df: DataFrame, *join_keys: str, how: str = "left_semi"
) -> DataFrame:
    """Filter ``lookup_table``, without shuffling it, to rows whose keys may be in ``df``; ``left_anti`` returns the rest.

    Only the keys' hash slots are broadcast, at most ``PREFILTER_SLOTS`` values. As with a Bloom filter, there are
    no false negatives, but hash collisions can cause false positives.
    """
    hash_slot = pmod(
        xxhash64(
            *(col(key).cast(lookup_table.schema[key].dataType) for key in join_keys)
        ),
        lit(PREFILTER_SLOTS),
    )
    slot_col = unused_column_name(lookup_table)
    return lookup_table.join(
        broadcast(df.select(hash_slot.alias(slot_col)).distinct()),
        hash_slot == col(slot_col),
        how,
    )


def look_up(
    df: DataFrame,
    lookup_table: DataFrame,
    join_key: str,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Left-join ``df`` with ``lookup_table``, whose keys must be unique. Null keys never match.

    Rows with a hot or null key are salted by input partition ID, and the lookup table's few hot rows are
    replicated for each salt value. Pass ``hot_keys`` if they can be found more cheaply than by sampling ``df``.
    """
    is_hot_key = col(join_key).isin(
        list(find_hot_keys(df, join_key) if hot_keys is None else hot_keys)
    )
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_salt = when(
        is_hot_key | col(join_key).isNull(), pmod(spark_partition_id(), lit(n_salts))
    ).otherwise(0)
    right_salt = explode(sequence(lit(0), when(is_hot_key, n_salts - 1).otherwise(0)))
    joined = df.withColumn(_SALT, left_salt).join(
        lookup_table.withColumn(_SALT, right_salt), [join_key, _SALT], "left"
    )
    return joined.drop(_SALT)
