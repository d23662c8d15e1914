"""Joins that stay balanced when a few keys hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tabrisk.functions.literals import sql_name
from tabrisk.runtime import (
    materialize_and_count,
    local_frame,
    materialize,
    get_parallelism,
)

SALT_COL = "_salt"

# Rows of one key that a task takes on when each finds one partner, and when each may find very many.
LOOKUP_ROWS_PER_SALT = 1_000_000
PAIR_JOIN_ROWS_PER_SALT = 1_000

# The list of hot keys is broadcast up to this length; a longer one is joined through a shuffle.
MAX_BROADCAST_HOT_KEYS = 100_000

# One row per group is broadcast up to this measured size.
MAX_BROADCAST_BYTES = 32 << 20


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    piece_rows: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides and the columns to match them on: ``keys``, and :data:`SALT` if a key is hot. No result changes.

    A key with more than ``piece_rows`` rows on the left is cut into pieces of that size by the hash of ``spread_by``,
    and its rows on the right are repeated for each piece. ``left`` is read twice, so it should be stored or cheap.
    """
    fingerprint = xxhash64(*keys).alias("_key")
    sizes = left.groupBy(fingerprint).agg(
        ceil(F.count("*") / piece_rows).alias("_pieces")
    )
    hot = sizes.filter("_pieces > 1").withColumn("_pieces", col("_pieces").cast("int"))
    listed = hot.orderBy("_key").take(MAX_BROADCAST_HOT_KEYS + 1)
    if not listed:
        return left, right, list(keys)
    if len(listed) <= MAX_BROADCAST_HOT_KEYS:
        pieces = broadcast(
            local_frame(left.sparkSession, listed, "_key bigint, _pieces int")
        )
    else:
        pieces = materialize(hot)
    count = coalesce("_pieces", lit(1))

    def salted(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.select("*", fingerprint)
            .join(pieces, "_key", "left")
            .withColumn(SALT_COL, salt)
            .drop("_key", "_pieces")
        )

    one_piece = pmod(F.hash(spread_by), count)
    every_piece = explode(sequence(lit(0), count - 1))
    return salted(left, one_piece), salted(right, every_piece), [*keys, SALT_COL]


def lookup_join(
    facts: DataFrame,
    details: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    fact_rows: int | None = None,
) -> DataFrame:
    """Inner or left join of ``facts``, where a key may be very frequent, with ``details``, which has few rows a key.

    Knowing ``fact_rows`` saves counting the keys where all rows together would not make one hot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fact_rows is not None and fact_rows <= LOOKUP_ROWS_PER_SALT:
        return facts.join(details, keys, how)
    left, right, on = salt_hot_keys(
        facts, details, keys, spread_by, LOOKUP_ROWS_PER_SALT
    )
    return left.join(right, on, how).drop(SALT_COL)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join whose output may be far larger than its inputs.

    The partition count is explicit, because adaptive execution would size the tasks by their small input. Neither
    side is broadcast, because size estimates do not see how much an exploded side has grown.
    """
    left, right, on = salt_hot_keys(
        left, right, keys, spread_by, PAIR_JOIN_ROWS_PER_SALT
    )
    return (
        left.repartition(get_parallelism(left.sparkSession), *on)
        .join(right.hint("merge"), on)
        .drop(SALT_COL)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on grouping ``keys``, where null is a value like any other.

    ``right`` has few rows per group. It is stored and measured, and broadcast if it is small; otherwise the large
    groups of ``left`` are salted.
    """
    texts = [name for name, kind in right.dtypes if kind in ("string", "binary")]
    row_bytes = " + ".join(
        [
            str(8 * len(right.columns)),
            *(f"coalesce(octet_length({sql_name(n)}), 0)" for n in texts),
        ]
    )
    right, size = materialize_and_count(right, expr(row_bytes))
    if size > MAX_BROADCAST_BYTES:
        left, right, keys = salt_hot_keys(
            left,
            right,
            keys,
            struct(*map(sql_name, left.columns)),
            LOOKUP_ROWS_PER_SALT,
        )
    renamed = {key: f"_right_{index}" for index, key in enumerate(keys)}
    same = [col(key).eqNullSafe(col(alias)) for key, alias in renamed.items()]
    groups = right.withColumnsRenamed(renamed)
    return left.join(
        groups if size > MAX_BROADCAST_BYTES else broadcast(groups), same, how
    ).drop(*renamed.values(), SALT_COL)
