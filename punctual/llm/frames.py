"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    substring,
    unhex,
)

from punctual.operators.planning import broadcast_limit, join_skewed, measure_bytes
from punctual.scratch import stage


def carried(docs: DataFrame) -> list[str]:
    """Return the temporary names that `stash_columns` gives to the columns of `docs`."""
    return [f"carried_{index}" for index in range(len(docs.columns))]


def stash_columns(docs: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Add `working_columns` and give the input columns temporary names to avoid collisions."""
    return docs.select("*", *working_columns.values()).toDF(
        *carried(docs), *working_columns
    )


def restore_columns(df: DataFrame, docs: DataFrame, *result_columns: str) -> DataFrame:
    """Undo `stash_columns(docs)`, with `result_columns` replacing input columns of the same name."""
    name_pairs = zip(carried(docs), docs.columns)
    restored_columns = (
        col(temp_name).alias(name)
        for temp_name, name in name_pairs
        if name.lower() not in result_columns
    )
    return df.select(*restored_columns, *result_columns)


def sanitize_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def hash_text(text: Column) -> Column:
    """Return a 16-byte hash of `text` for use as a join key."""
    return coalesce(unhex(substring(sha2(text, 256), 1, 32)), lit(b""))


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialised lookup table with a flat schema on a possibly skewed `join_key`.

    The table is broadcast if it fits the limit; otherwise hot keys are split in a shuffle join.
    """
    (size_bytes,) = measure_bytes((lookup_df, lookup_df.columns))
    if size_bytes <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), join_key, how)
    return join_skewed(df, lookup_df, [join_key], how)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add `total_before`: the sum of the integer `amount` over all preceding rows in `order_by`.

    Range partitions are summed in parallel, and only one total per partition is collected. Tied
    rows are ordered arbitrarily and may span partitions, so duplicate sort keys do not cause skew.
    """

    def add_partition_prefix_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            amounts = batch["amount"].to_numpy()
            yield batch.append_column(
                "in_range", pa.array(running_total + np.cumsum(amounts) - amounts)
            )
            running_total += amounts.sum()

    # Sort first so that tie-breaking is consistent across task retries.
    partitioned_df = (
        df.sortWithinPartitions(*order_by)
        .withColumns(
            {"amount": amount.cast("long"), "tie": monotonically_increasing_id()}
        )
        .repartitionByRange(*order_by, "tie")
        .sortWithinPartitions(*order_by)
        .withColumn("range_no", spark_partition_id())
        .drop("tie")
    )
    schema = partitioned_df.withColumn("in_range", col("amount")).schema
    # Every job resamples the range boundaries, so materialise the rows to keep them fixed.
    summed_df = stage(
        partitioned_df.mapInArrow(add_partition_prefix_sum, schema), "ranges"
    )
    partition_totals = dict(
        sorted(summed_df.groupBy("range_no").sum("amount").collect())
    )
    offsets = [0, *accumulate(partition_totals.values())][:-1]
    columns = {
        "range_no": pa.array(partition_totals.keys(), "int32"),
        "earlier": pa.array(offsets, "int64"),
    }
    offsets_df = df.sparkSession.createDataFrame(pa.table(columns))
    return summed_df.join(broadcast(offsets_df), "range_no").select(
        *df.columns, (col("earlier") + col("in_range")).alias("total_before")
    )
