"""Rankings and running totals that avoid moving an entire table or group into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName, coalesce_zero
from tallymark.plans.workspace import materialize

# Fetch this multiple of k rows when looking for k distinct rows, to allow for duplicates.
_OVERFETCH_FACTOR = 2


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``. Each task emits only its local top k."""
    _validate_k(k)
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_k_distinct(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the ``top_k`` distinct rows of ``df``. ``order_by`` must order them without ties.

    Each task emits only its top rows, including duplicates, which avoids a full shuffle. The table
    is read again and deduplicated only if duplicates leave too few distinct rows in that result.
    """
    _validate_k(k)
    fetch_limit = _OVERFETCH_FACTOR * k
    top_rows = df.orderBy(*order_by).limit(fetch_limit).groupBy(*df.columns)
    top_rows = materialize(top_rows.agg(F.count("*").alias("_copies")), "first-rows")
    n_distinct, n_rows = (
        top_rows.coalesce(1).agg(F.count("*"), coalesce_zero(F.sum("_copies"))).first()
    )
    needs_rescan = n_distinct < k and n_rows == fetch_limit
    return top_k(
        df.distinct() if needs_rescan else top_rows.drop("_copies"), order_by, k
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``place``.

    At most ``k`` rows per partition and group reach the final ranking. Spark applies this limit
    itself up to a configured ``k`` (``WindowGroupLimit`` in the plan); above that threshold, rows
    are first ranked within each partition.
    """
    _validate_k(k)

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", rank).filter(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = rank_and_limit(with_partition_id, *group_by, "_task").drop(
            "_task", "place"
        )
    return rank_and_limit(df, *group_by)


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute row numbers and cumulative sums within each group, ordered by ``order_by``.

    Adds ``place`` (1-based) and ``group_size``. For each ``name: column`` in ``sums`` it adds
    ``name``, the column's cumulative sum, and ``name_total``, its sum over the group.

    Rows are range-partitioned into slices of roughly equal size. Each slice is summed independently
    and offset by the totals of the preceding slices. Only a slice's first and last group can span
    multiple slices, so at most two offsets per slice are broadcast.
    """
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    partitioned = df.repartitionByRange(*group_by, *order_by)
    # Materialize because range boundaries are sampled and both passes must see the same ones.
    sliced = materialize(
        partitioned.withColumns(
            {"_slice": F.spark_partition_id(), "_group": group_key}
        ),
        "slices",
    )
    measures = [("place", "group_size", F.lit(1))]
    measures += [
        (name, f"{name}_total", F.col(column)) for name, column in sums.items()
    ]

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(*(F.sum(value).alias(name) for name, _, value in measures))
        .select(
            "_group",
            "_slice",
            F.count("*").over(group_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}")
                for name, _, _ in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"_{total}")
                for name, total, _ in measures
            ),
        )
        .filter(F.col("_slices") > 1)
    )

    slice_window = Window.partitionBy("_group", "_slice")
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    new_cols = []
    for name, total, value in measures:
        new_cols.append(
            (
                coalesce_zero(f"_{name}")
                + coalesce_zero(F.sum(value).over(running_window))
            ).alias(name)
        )
        new_cols.append(
            F.coalesce(f"_{total}", F.sum(value).over(slice_window)).alias(total)
        )
    joined = sliced.join(F.broadcast(offsets), ["_group", "_slice"], "left")
    return joined.select(*df.columns, *new_cols)


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"the number of rows to keep must be at least 1, got {k}")
