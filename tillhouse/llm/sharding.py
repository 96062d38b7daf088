"""Write records in a seeded random order to shards of equal row count, using a two-pass external shuffle.

The first pass hash-partitions the records into buckets that fit in a task's memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. The concatenated buckets form a uniform permutation, which is split into shards.
Records cross the network once, and only built-in Spark functions are used.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.rows import pack_rows, unpack_rows
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.ranking import with_running_total
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.scratch import materialize, materialize_with_totals
from tillhouse.sources.sizing import get_shuffle_partitions

# Per-record memory overhead in a task. This also bounds the number of tiny records in a bucket.
_RECORD_OVERHEAD_BYTES = 256
_COPIES_PER_TASK = 1024


def write_shards(
    records: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to the new directory `path` and return the rows read back from it.

    Each shard is a Parquet partition directory `shard=<n>`. Reading its files in numeric order yields rows in slot order.
    """
    shuffled = shuffle_into_shards(records, shards, seed, bucket_bytes)
    shuffled.write.partitionBy("shard").parquet(path, compression="zstd")
    return records.sparkSession.read.schema(shuffled.schema).parquet(escape_glob(path))


def shuffle_into_shards(
    records: DataFrame, shards: int, seed: int, bucket_bytes: int
) -> DataFrame:
    """Assign each record a `shard` and a `slot` in it, both contiguous from 0. Shard sizes differ by at most one row.

    The order depends on the record values, seed and bucket size, not on input partitioning, so a retried task writes
    the same rows. Records may have any columns, nulls and texts of any length. Duplicate rows are preserved and
    shuffled independently. If there are fewer records than shards, or none, the unused shards are empty. Input columns
    named `shard` or `slot` are overwritten.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    row_string = col("row").cast("string")
    hashed = pack_rows(records).withColumns(
        {"hash": xxhash64(row_string), "bytes": octet_length(row_string)}
    )
    hash_stats, totals = materialize_with_totals(
        hashed.groupBy("hash").agg(
            count("*").alias("copies"), F.sum("bytes").alias("bytes")
        ),
        rows=coalesce(F.sum("copies"), lit(0)),
        bytes=coalesce(F.sum("bytes"), lit(0)),
        repeats=bool_or(col("copies") > 1),
    )
    n_buckets = max(
        1,
        ceil(
            (totals["bytes"] + totals["rows"] * _RECORD_OVERHEAD_BYTES) / bucket_bytes
        ),
    )
    if totals["repeats"]:
        indexed = rows_to_count = _with_duplicate_index(
            hashed.drop("bytes"), materialize(hash_stats.filter("copies > 1"))
        )
    else:
        indexed, rows_to_count = (
            df.withColumn("copy", lit(0).cast("long")) for df in (hashed, hash_stats)
        )

    bucket = (
        pmod(xxhash64(lit(seed), "hash", "copy"), lit(n_buckets))
        .cast("int")
        .alias("bucket")
    )
    bucket_sizes = with_running_total(
        materialize(rows_to_count.groupBy(bucket).agg(count("*").alias("size"))),
        "size",
        ["bucket"],
    )
    bucket_offsets = bucket_sizes.select(
        "bucket", "size", (col("running_total") - col("size")).alias("start")
    )
    permutations = with_fisher_yates(
        bucket_offsets.repartitionById(n_buckets, "bucket"), seed
    )

    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("hash", "copy")) - 1
    )
    bucketed = indexed.select("row", "hash", "copy", bucket).repartitionById(
        n_buckets, "bucket"
    )
    permuted = bucketed.withColumn("arrival", index_in_bucket).join(
        permutations.hint("merge"), "bucket"
    )
    permuted = permuted.select(
        "row", (col("start") + col("places")[col("arrival")]).alias("place")
    )

    # Shard s starts at global position ceil(s * n_rows / shards).
    n_rows = max(totals["rows"], 1)
    shard_sql = f"(place * {shards} div {n_rows})"
    slot = expr(f"place - ({shard_sql} * {n_rows} + {shards - 1}) div {shards}")
    return unpack_rows(
        permuted, slot=slot, shard=expr(shard_sql).cast("int")
    ).sortWithinPartitions("shard", "slot")


def swap_index(seed: int, bucket: Column, step: Column) -> Column:
    """Return the index in [0, `step`] that Fisher-Yates swaps with index `step` of a bucket."""
    return pmod(xxhash64(lit(seed), bucket, step), step + 1).cast("int")


def with_fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add `places` to (`bucket`, `size`) rows: each record's final position after all swaps, in ascending step order.

    Spark arrays are immutable, so applying the swaps sequentially would take quadratic time. Each record's moves are
    traced instead. Step `i` puts record `i` at its swap index. The next step `k` with that swap index moves it to `k`,
    the next step with swap index `k` moves it again, and so on. Pointer doubling finds the ends of these chains.
    """
    step = col("step")
    swaps = buckets.withColumn(
        "step", explode(sequence(lit(0), col("size").cast("int") - 1))
    )
    swaps = swaps.withColumn("partner", swap_index(seed, col("bucket"), step))
    swap_positions = swaps.withColumn(
        "place", explode(array_distinct(array("partner", "step")))
    )
    next_step = lead("step").over(Window.partitionBy("bucket", "place").orderBy("step"))
    swap_positions = swap_positions.withColumn("moves_to", coalesce(next_step, "place"))

    def collect_moves_from(position: Column) -> Column:
        sorted_moves = sort_array(
            collect_list(when(col("place") == position, struct("step", "moves_to")))
        )
        return sorted_moves["moves_to"]

    moves = swap_positions.groupBy(buckets.columns).agg(
        collect_moves_from(col("partner")).alias("first_move"),
        collect_moves_from(step).alias("next_move"),
    )
    final_positions = aggregate(
        sequence(lit(0), F.ceil(log2("size"))),
        col("next_move").cast("array<int>"),
        lambda pointers, _: transform(pointers, lambda position: pointers[position]),
        lambda pointers: zip_with(
            "first_move",
            sequence(lit(0), size(pointers) - 1),
            lambda position, record_idx: when(
                position > record_idx, pointers[position]
            ).otherwise(position),
        ),
    )
    return moves.select(*buckets.columns, final_positions.alias("places"))


def _with_duplicate_index(hashed: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Add a zero-based `copy` index within each group of identical rows.

    Duplicates are counted and then regenerated in chunks, so no task has to hold an entire group.
    """
    counts = semi_join(hashed, duplicate_hashes, "hash").groupBy("row", "hash").count()
    chunks = counts.withColumn(
        "first", explode(sequence(lit(0), col("count") - 1, lit(_COPIES_PER_TASK)))
    )
    copy_indices = sequence(
        "first", least(col("first") + _COPIES_PER_TASK, "count") - 1
    )
    duplicate_rows = chunks.repartition(
        get_shuffle_partitions(chunks), "hash", "first"
    ).select("row", "hash", explode(copy_indices))
    unique_rows = anti_join(hashed, duplicate_hashes, "hash").select(
        "row", "hash", lit(0).cast("long").alias("copy")
    )
    return unique_rows.union(duplicate_rows)
