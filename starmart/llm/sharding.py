"""Balanced sharding along a Hilbert curve over several metadata columns, using only built-in functions.

Sorting by one column enables data skipping for that column alone. A contiguous range of the curve is clustered in all
its dimensions, so a filter on any of them reads few shards::

    layout = HilbertLayout.fit(docs, ["lang", "source", "n_chars"], shards=4000, weight=F.octet_length("text"))
    write_shards_with_manifest(docs, layout, "corpus/")
    read_rows_in_ranges(spark, "corpus/", {"lang": ("de", "de"), "n_chars": (0, 500)})

A layout is a small set of range boundaries, computed from all rows without shuffling any text. Shard assignment is
then a column expression, and the documents themselves are shuffled only on write.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from starmart.llm.cuts import Cuts
from starmart.llm.hilbert import hilbert_index
from starmart.operators.ordered import OrderedGroups, RunningSum
from starmart.runtime import run_concurrently
from starmart.sources import storage

Ranges = Mapping[str, tuple[object, object]]


@dataclass(frozen=True)
class HilbertLayout:
    """The quantisation boundaries of each dimension, and the shard boundaries along the resulting Hilbert curve."""

    grid: Mapping[str, Cuts]
    bits: int
    runs: Cuts
    shards: int
    id_column: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: Sequence[str],
        shards: int,
        weight: Column | None = None,
        bits: int = 8,
        id_column: str = "doc_id",
    ) -> "HilbertLayout":
        """Fit ``shards`` curve ranges of equal integer ``weight``, or by default with row counts at most one apart.

        Each dimension, of any orderable type, is quantised by rank into ``2 ** bits`` cells, so skew wastes no part
        of the grid. Null dimension values sort first, and null weights count as 0. Rows within a cell are ordered by
        id, so a dense cell can span many shards; rows with the same cell and id stay together. A shard deviates from
        its target weight by at most the largest row weight, and may be empty if there are too few rows. An empty table
        gives a layout with a single range.
        """
        if shards < 1:
            raise ValueError("there must be at least one shard")

        def quantise(name: str) -> Cuts:
            return Cuts.even(
                docs.groupBy(_null_safe_sort_key(name).alias("key")).agg(
                    count("*").alias("weight")
                ),
                1 << bits,
            )

        grid = dict(
            zip(dimensions, run_concurrently(docs.sparkSession, quantise, dimensions))
        )
        row_weight = lit(1) if weight is None else coalesce(weight, lit(0))
        weighted_keys = docs.select(
            _place(_curve_index(grid, bits), id_column), row_weight.cast("long")
        ).toDF("key", "weight")
        return cls(grid, bits, Cuts.even(weighted_keys, shards), shards, id_column)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``curve_index`` and ``shard`` columns, without a shuffle."""
        indexed = docs.withColumn("curve_index", _curve_index(self.grid, self.bits))
        return indexed.withColumn("shard", self.runs.part(self._place))

    def assign_slots(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`assign` and add a zero-based ``slot`` within each shard. This sorts rows, so drop text first."""
        assigned = self.assign(docs).withColumn("slot", lit(0))
        packed = assigned.select(
            "shard", self._place.alias("place"), struct("*").alias("row")
        )
        numbered = (
            OrderedGroups.of(packed, ["shard"], ["place"])
            .with_columns(upto=RunningSum(lit(1)))
            .rows
        )
        return numbered.select(
            col("row").withField("slot", col("upto") - 1).alias("row")
        ).select("row.*")

    def write(self, docs: DataFrame, path: str) -> None:
        """Write one Parquet file per shard, in curve order, to ``shard=N`` partitions in the new directory ``path``."""
        partitioned = self.assign(docs).repartitionById(self.shards, col("shard"))
        partitioned.sortWithinPartitions("shard", self._place).write.partitionBy(
            "shard"
        ).parquet(path)

    def manifest(self, docs: DataFrame) -> DataFrame:
        """Return ``(shard, rows, low, high)``: each shard's row count and the min and max of every dimension."""
        low, high = (
            struct(*(agg_func(name).alias(name) for name in self.grid))
            for agg_func in (F.min, F.max)
        )
        return (
            self.assign(docs)
            .groupBy("shard")
            .agg(count("*").alias("rows"), low.alias("low"), high.alias("high"))
        )

    @property
    def _place(self) -> Column:
        return _place(col("curve_index"), self.id_column)


def prune_shards(manifest: DataFrame, ranges: Ranges) -> DataFrame:
    """Filter the manifest to shards that may hold a row within all the inclusive ``ranges``. Others can be skipped."""
    for name, (lower_bound, upper_bound) in ranges.items():
        manifest = manifest.where(
            (col("high")[name] >= lower_bound) & (col("low")[name] <= upper_bound)
        )
    return manifest


def write_shards_with_manifest(
    docs: DataFrame, layout: HilbertLayout, path: str
) -> None:
    """Write ``shards`` and ``manifest`` under ``path``. The manifest is written last, once the shards are complete."""
    shards_path = storage.join(path, "shards")
    if docs.isEmpty():
        # An empty partitioned write produces no data files, so readers could not infer the schema.
        layout.assign(docs).write.parquet(shards_path)
    else:
        layout.write(docs, shards_path)
    layout.manifest(docs).write.parquet(storage.join(path, "manifest"))


def read_rows_in_ranges(spark: SparkSession, path: str, ranges: Ranges) -> DataFrame:
    """Read the rows within all the inclusive ``ranges`` from the output of :func:`write_shards_with_manifest`.

    Shards pruned by the manifest are not scanned.
    """
    shards_path, manifest_path = (
        storage.escape_glob(storage.join(path, name)) for name in ("shards", "manifest")
    )
    shard_ids = [
        shard
        for (shard,) in prune_shards(spark.read.parquet(manifest_path), ranges)
        .select("shard")
        .collect()
    ]
    rows = spark.read.parquet(shards_path).where(col("shard").isin(shard_ids))
    for name, (lower_bound, upper_bound) in ranges.items():
        rows = rows.where(col(name).between(lower_bound, upper_bound))
    return rows


def _null_safe_sort_key(dimension: str) -> Column:
    """Wrap the column in a struct so that null compares as the lowest value."""
    return struct(col(dimension).alias("value"))


def _curve_index(grid: Mapping[str, Cuts], bits: int) -> Column:
    return hilbert_index(
        [
            boundaries.part(_null_safe_sort_key(name))
            for name, boundaries in grid.items()
        ],
        bits,
    )


def _place(curve_index: Column, id_column: str) -> Column:
    return struct(curve_index.alias("index"), col(id_column).alias("id"))
