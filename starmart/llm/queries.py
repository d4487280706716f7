"""Queries that run each operator on a full corpus table with production settings. Texts are returned as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from starmart.llm import corpus
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.chat_trees import ChatPacker, pack_conversations, unpack_conversations
from starmart.llm.chunk_reuse import encode_documents
from starmart.llm.embedding_dedup import find_embedding_near_duplicates
from starmart.llm.language_id import train_language_model
from starmart.llm.license_rules import COMMON_NAME_RULES, RULES
from starmart.llm.licenses import distinct_labels, scan_licenses
from starmart.llm.mixing import Mix, mix_sources
from starmart.llm.neighbours import find_nearest_neighbours
from starmart.llm.quality import train_quality_model
from starmart.llm.sharding import HilbertLayout
from starmart.llm.simhash import near_duplicate_groups
from starmart.runtime import materialize

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUALITY_THRESHOLD = 0.5
COSINE_THRESHOLD = 0.93
NEIGHBOURS = 5
QUERY_SPACING = 50


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards of near-equal byte size, clustered by language, source and size."""
    text = corpus.utf8("text")
    text_stats = [
        (length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    ]
    metadata = materialize(
        corpus.read_documents(spark, data_dir).select(
            "doc_id", "lang", "source", *text_stats
        )
    )
    layout = HilbertLayout.fit(
        metadata, ["lang", "source", "size"], SHARDS, weight=col("size")
    )
    balance_by = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = layout.assign_slots(metadata)
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    usage = build_standard_mix(corpus.read_documents(spark, data_dir)).usage()
    return usage.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the held-out third."""
    docs = corpus.read_documents(spark, data_dir)
    model = train_language_model(docs.where(~corpus.is_held_out()))
    predictions = docs.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        model.identify("text").alias("found"),
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        corpus.read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near-duplicates with the same label, its group, and whether to keep it."""
    return find_embedding_near_duplicates(
        corpus.read_embeddings(spark, data_dir), COSINE_THRESHOLD, group_column="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using a model trained without the labels of the held-out third."""
    docs = corpus.read_documents(spark, data_dir)
    model = train_quality_model(
        docs, corpus.read_labels(spark, data_dir).where(~corpus.is_held_out())
    )
    scored = docs.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all vectors, of each vector whose id is divisible by 50."""
    vectors = corpus.read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors.where(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The ``base`` columns report the four common names, even when suppressed."""
    common_detections = F.filter(
        "detections",
        lambda detection: detection["rule"].isin(
            [RULES.index(rule) for rule in COMMON_NAME_RULES]
        ),
    )
    base = col("base")
    scanned = scan_licenses(
        corpus.read_documents(spark, data_dir).select("doc_id", "text")
    ).withColumn("base", common_detections)
    return scanned.select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base["first_word"]).alias("first_word"),
        array_max(base["first_word"]).alias("last_word"),
        array_join(distinct_labels(base), ",").alias("base_labels"),
        array_join(sort_array(array_union(base["label"], "licenses")), ",").alias(
            "labels"
        ),
        col("license_score").alias("score"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    return tokenise_and_verify(corpus.read_documents(spark, data_dir)).drop("token_ids")


def tokenise_and_verify(docs: DataFrame) -> DataFrame:
    """Return each row's default-vocabulary ``token_ids``, their count, and digests of the ids and decoded text."""
    return encode_documents(docs, ByteBpe.from_file(), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 150% of the word count, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), scale=1.5, max_epochs=2)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Pack conversations as prefix trees, unpack them from the tokens, and return counts and digests for each."""
    packer = ChatPacker(ByteBpe.from_file())
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join("trained", "")
    return unpack_conversations(pack_conversations(turns, packer), packer).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
