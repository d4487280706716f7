"""Mix sources by weight, so that every window of the training stream stays close to the target proportions.

Each source is shuffled once per epoch and split into fixed-size token blocks. The stream is a sequence of slots. Each
slot is assigned to the source whose cumulative-weight interval contains the next van der Corput point, and a source's
k-th slot receives its k-th block. After n slots a source is within about log n blocks of its target share, compared
with an error of about sqrt(n) for random sampling.

Planning shuffles only ids and sizes, and each source is distributed across all tasks regardless of its size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.corpus import word_count
from starmart.llm.cuts import Cuts
from starmart.llm.tasks import get_shuffle_partitions
from starmart.operators.joins import skew_join
from starmart.operators.ordered import OrderedGroups, RunningSum
from starmart.operators.selection import union_all
from starmart.runtime import materialize, create_summary_df

# Limit the number of sources because per-source quotas are computed in driver memory.
MAX_SOURCES = 100_000

Source = str | None


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources into a training stream.

    ``documents`` has ``(id, source, size, source_size, target)`` for every document, whether sampled or not.
    ``pieces`` describes the stream as ``(slot, offset, id, source, size, epoch, taken, first_token, tokens)``. Each row
    places ``tokens`` tokens of a document at ``offset`` in block ``slot``. ``taken`` is the total number of tokens
    sampled from that document in that ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame
    slots: int
    id_column: str
    source_column: str

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, each document's token count in the stream, including repeats."""
        token_counts = self.pieces.groupBy("id", "source").agg(
            F.sum("tokens").alias("taken")
        )
        return skew_join(
            self.documents, token_counts, ["id", "source"], "left", null_safe=True
        ).fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in stream order, once per epoch that samples at least half of their tokens."""
        first_pieces = self.pieces.where(
            (col("first_token") == 0) & (2 * col("taken") >= col("size"))
        )
        keyed_docs = docs.select(
            *_id_and_source_columns(self.id_column, self.source_column),
            struct("*").alias("row"),
        )
        positions = materialize(first_pieces.select("id", "source", "slot", "offset"))
        positioned_docs = skew_join(
            keyed_docs, positions, ["id", "source"], null_safe=True
        )
        return (
            self._in_runs(positioned_docs)
            .sortWithinPartitions("slot", "offset")
            .select("row.*")
        )

    def blocks(self, docs: DataFrame, token_column: str) -> DataFrame:
        """Build the ordered token stream as ``(slot, source, token_column, documents)``, one row per block.

        The mix must have been planned using the sizes of the arrays in ``token_column``. ``documents`` lists each
        document's ``id``, its ``offset`` in the block and ``first_token``, the index of its first included token.
        Rows with the same id and source are concatenated. A document is not replicated for each block it spans.
        """
        slice_spec = struct("slot", "offset", "first_token", "tokens").alias("cut")
        doc_tokens = docs.select(
            *_id_and_source_columns(self.id_column, self.source_column),
            col(token_column).alias("content"),
        )
        concatenated_tokens = flatten(sort_array(collect_list("content"))).alias(
            "content"
        )
        grouped = union_all(
            [doc_tokens, self.pieces.select("id", "source", slice_spec)]
        ).groupBy("id", "source")
        documents = grouped.agg(concatenated_tokens, collect_list("cut").alias("cuts"))

        def slice_tokens(piece: Column) -> Column:
            start = (piece["first_token"] + 1).cast("int")
            length = piece["tokens"].cast("int")
            return piece.withField("tokens", F.slice("content", start, length))

        pieces = self._in_runs(
            documents.select("id", "source", inline(transform("cuts", slice_tokens)))
        )
        sorted_pieces = sort_array(
            collect_list(struct("offset", "id", "first_token", "tokens"))
        ).alias("parts")
        blocks = (
            pieces.groupBy("run", "slot", "source")
            .agg(sorted_pieces)
            .sortWithinPartitions("slot")
        )
        return blocks.select(
            "slot",
            "source",
            flatten("parts.tokens").alias(token_column),
            transform("parts", lambda piece: piece.dropFields("tokens")).alias(
                "documents"
            ),
        )

    def _in_runs(self, df: DataFrame) -> DataFrame:
        """Range-partition by slot, with ``run`` as the partition id. Slots are evenly sized, so no sampling is needed."""
        num_partitions = max(
            1, min(self.slots, get_shuffle_partitions(df.sparkSession))
        )
        partition_id = _div(col("slot") * num_partitions, lit(max(1, self.slots))).cast(
            "int"
        )
        return df.withColumn("run", partition_id).repartitionById(
            num_partitions, col("run")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    scale: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 2048,
    seed: int = 0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> Mix:
    """Plan a stream of ``scale`` times the corpus token count, using each document at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence cycled over the sources
    in code point order. Each source contributes exactly its rounded target, so its last block and document may be
    truncated. ``tokens`` is the document size, by default the word count of ``text``. The stream is deterministic for
    a given seed.

    Null is a valid source and sorts last. Documents with null or zero size are never sampled, and long documents span
    multiple blocks. Rows with the same id and source count as one document, with their sizes summed. Empty input
    produces an empty mix, and other columns are ignored.
    """
    spark = docs.sparkSession
    size = greatest(word_count("text") if tokens is None else tokens, lit(0)).alias(
        "size"
    )
    row_sizes = docs.select(*_id_and_source_columns(id_column, source_column), size)
    doc_sizes = materialize(
        row_sizes.groupBy("id", "source").agg(F.sum("size").alias("size"))
    )

    source_sizes = _collect_source_sizes(doc_sizes)
    if not isinstance(weights, Mapping):
        weights = dict(zip(source_sizes, cycle(weights)))
    targets = compute_capped_targets(source_sizes, weights, scale, max_epochs)
    quotas = [round(targets[source]) for source in source_sizes]
    source_quotas = create_summary_df(
        spark,
        [
            (source, i, source_sizes[source], targets[source], quotas[i])
            for i, source in enumerate(source_sizes)
        ],
        "source string, number int, source_size long, target double, quota long",
    )

    documents = skew_join(doc_sizes, source_quotas, "source", null_safe=True)
    block_counts = [-(-quota // block_tokens) for quota in quotas]
    pieces = skew_join(
        _split_into_blocks(documents, block_tokens, seed),
        build_block_schedule(spark, block_counts),
        ["number", "block"],
    )
    return Mix(
        documents.select("id", "source", "size", "source_size", "target"),
        pieces.select(
            "slot",
            "offset",
            "id",
            "source",
            "size",
            "epoch",
            "taken",
            "first_token",
            "tokens",
        ),
        sum(block_counts),
        id_column,
        source_column,
    )


def compute_capped_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    scale: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``scale`` times the total token count across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the other sources.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source, 0) > 0
    }
    remaining_tokens = Fraction(scale) * sum(source_sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(source_sizes, 0.0)
    for source in sorted(
        positive_weights, key=lambda name: source_sizes[name] / positive_weights[name]
    ):
        target = min(
            remaining_tokens * positive_weights[source] / remaining_weight,
            max_epochs * source_sizes[source],
        )
        targets[source] = float(target)
        remaining_tokens -= target
        remaining_weight -= positive_weights[source]
    return targets


def build_block_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign a source block to each slot as ``(slot, number, block)``, where source i has ``block_counts[i]`` blocks.

    The points are the bit-reversed integers below the total block count. Each occurs once, so a source's slot count
    equals the length of its interval. Ranks are computed in closed form to avoid a sort.
    """
    bounds = list(accumulate(block_counts, initial=0))
    intervals = create_summary_df(
        spark,
        zip(range(len(block_counts)), bounds, bounds[1:]),
        "number int, low long, high long",
    )
    points = (
        spark.range(bounds[-1])
        .toDF("point")
        .withColumn("number", Cuts.at(bounds[:-1]).part(col("point")))
    )
    num_bits = bounds[-1].bit_length()
    return skew_join(points, intervals, "number").select(
        _count_earlier_points_below(lit(bounds[-1]), num_bits).alias("slot"),
        "number",
        (
            _count_earlier_points_below(col("high"), num_bits)
            - _count_earlier_points_below(col("low"), num_bits)
        ).alias("block"),
    )


def _count_earlier_points_below(bound: Column, num_bits: int) -> Column:
    """Count the points below ``bound`` that precede ``point`` in the van der Corput sequence.

    An earlier point has a 0 in the lowest bit where the two differ. For each set bit, those points are evenly spaced.
    """
    point = col("point")

    def add_points_for_bit(acc: Column, bit: Column) -> Column:
        num_earlier = _div(bound - point % bit + 2 * bit - 1, 2 * bit)
        return acc + when(point.bitwiseAND(bit) != 0, num_earlier).otherwise(0)

    return aggregate(
        lit([1 << bit for bit in range(num_bits)]).cast("array<long>"),
        lit(0).cast("long"),
        add_points_for_bit,
    )


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split the documents at block boundaries."""
    size, start, taken, block = (
        col(name) for name in ("size", "start", "taken", "block")
    )
    last_epoch = _div(col("quota") - 1, col("source_size")).cast("int")
    doc_epochs = (
        documents.where((size > 0) & (col("quota") > 0))
        .select(
            "number",
            "id",
            "source",
            "size",
            "quota",
            explode(sequence(lit(0), last_epoch)).alias("epoch"),
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "id"))
    )
    shuffled = OrderedGroups.of(
        doc_epochs, ["number"], ["epoch", "draw", "id"]
    ).with_columns(upto=RunningSum(size))
    block_size = lit(block_tokens)
    piece_start = greatest(start, block * block_size)
    piece_end = least(start + taken, (block + 1) * block_size)
    return (
        shuffled.rows.withColumn("start", col("upto") - size)
        .withColumn("taken", least(size, col("quota") - start))
        .where(taken > 0)
        .withColumn(
            "block",
            explode(
                sequence(_div(start, block_size), _div(start + taken - 1, block_size))
            ),
        )
        .withColumns(
            {
                "offset": piece_start - block * block_size,
                "first_token": piece_start - start,
                "tokens": piece_end - piece_start,
            }
        )
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(col("source").asc_nulls_last())
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(totals)


def _id_and_source_columns(id_column: str, source_column: str) -> list[Column]:
    return [
        col(id_column).alias("id"),
        col(source_column).cast("string").alias("source"),
    ]


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
