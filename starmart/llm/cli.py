"""CLI with one subcommand per operator. Each reads a Parquet table and writes a new directory, so they can be chained."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, size, struct

from starmart.cli.options import CommandHandler, add_command, assignment
from starmart.llm.byte_bpe import DEFAULT_FILE, ByteBpe
from starmart.llm.chat_trees import ChatPacker, pack_conversations
from starmart.llm.chunk_reuse import encode_documents
from starmart.llm.embedding_dedup import find_embedding_near_duplicates
from starmart.llm.language_id import train_language_model
from starmart.llm.licenses import scan_licenses
from starmart.llm.mixing import mix_sources
from starmart.llm.model_files import (
    load_language_model,
    load_quality_model,
    save_language_model,
    save_quality_model,
)
from starmart.llm.neighbours import measure_recall, find_nearest_neighbours
from starmart.llm.quality import train_quality_model
from starmart.llm.sharding import HilbertLayout, write_shards_with_manifest
from starmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from starmart.runtime import materialize, scratch_scope
from starmart.session import create_session
from starmart.sources import storage


def train_quality(spark: SparkSession, args: Namespace) -> None:
    """Train a quality model on labelled documents."""
    save_quality_model(
        spark,
        train_quality_model(
            _read_parquet(spark, args.input), _read_parquet(spark, args.labels)
        ),
        args.output,
    )


def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Add a quality_score column and keep the documents that meet the minimum score."""
    scored_df = _read_parquet(spark, args.input).withColumn(
        "quality_score", load_quality_model(spark, args.model).score("text")
    )
    scored_df.where(col("quality_score") >= args.min_score).write.parquet(args.output)


def train_language(spark: SparkSession, args: Namespace) -> None:
    """Train a language identification model on documents with a non-null lang."""
    save_language_model(
        spark, train_language_model(_read_parquet(spark, args.input)), args.output
    )


def filter_language(spark: SparkSession, args: Namespace) -> None:
    """Add a language column and keep the documents that are unambiguously in a selected language."""
    model = load_language_model(spark, args.model)
    if unknown := sorted(set(args.keep) - set(model.languages)):
        raise ValueError(f"the model doesn't know {unknown}")
    identified_df = _read_parquet(spark, args.input).withColumn(
        "language", model.identify("text")
    )
    is_selected_language = col("language.lang").isin(list(args.keep or model.languages))
    identified_df.where(
        is_selected_language & ~col("language.ambiguous")
    ).write.parquet(args.output)


def find_licenses(spark: SparkSession, args: Namespace) -> None:
    """Annotate each document with the license statements it contains."""
    scan_licenses(_read_parquet(spark, args.input)).write.parquet(args.output)


def dedup_texts(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents, keeping one per group of near-duplicates."""
    dedup_fn = near_duplicate_groups if args.groups else drop_near_duplicates
    dedup_fn(
        _read_parquet(spark, args.input), args.shingle_words, args.max_distance
    ).write.parquet(args.output)


def dedup_vectors(spark: SparkSession, args: Namespace) -> None:
    """Group near-duplicate embeddings and flag one per group to keep."""
    find_embedding_near_duplicates(
        _read_parquet(spark, args.input), args.min_cosine, args.within
    ).write.parquet(args.output)


def search(spark: SparkSession, args: Namespace) -> int:
    """Find the nearest neighbours of each query embedding."""
    queries = _read_parquet(spark, args.queries)
    candidates = _read_parquet(spark, args.input)
    find_nearest_neighbours(queries, candidates, args.neighbours).write.parquet(
        args.output
    )
    if args.min_recall is None:
        return 0
    recall = measure_recall(
        _read_parquet(spark, args.output), queries, candidates, args.neighbours
    )
    print(f"recall {recall:.4f}")
    return int(recall < args.min_recall)


def encode(spark: SparkSession, args: Namespace) -> None:
    """Tokenize documents and write their doc_id, source and token_ids."""
    keyed_df = _read_parquet(spark, args.input).select(
        struct("doc_id", "source").alias("key"), "text"
    )
    encoded_df = encode_documents(
        keyed_df, ByteBpe.from_file(args.tokenizer), id_column="key"
    )
    encoded_df.select("key.*", "token_ids").write.parquet(args.output)


def decode(spark: SparkSession, args: Namespace) -> None:
    """Replace the token_ids of encoded documents or blocks with the decoded text."""
    text = ByteBpe.from_file(args.tokenizer).decoded("token_ids")
    _read_parquet(spark, args.input).withColumn("text", text).drop(
        "token_ids"
    ).write.parquet(args.output)


def mix(spark: SparkSession, args: Namespace) -> None:
    """Mix encoded documents into fixed-length token blocks, in training order."""
    docs = _read_parquet(spark, args.input)
    weights = {source: float(weight) for source, weight in args.weight}
    token_count = size("token_ids")
    mix_plan = mix_sources(
        docs,
        weights or [1],
        args.scale,
        args.max_epochs,
        args.block_tokens,
        args.seed,
        token_count,
    )
    mix_plan.blocks(docs, "token_ids").write.parquet(args.output)


def pack_chats(spark: SparkSession, args: Namespace) -> None:
    """Pack conversation turns into token prefix trees."""
    packer = ChatPacker(ByteBpe.from_file(args.tokenizer))
    pack_conversations(
        _read_parquet(spark, args.input), packer, args.pack_tokens
    ).write.parquet(args.output)


def shard(spark: SparkSession, args: Namespace) -> None:
    """Write documents as shards of similar byte size, with a manifest for data skipping."""
    docs = _read_parquet(spark, args.input)
    # Fitting the layout scans its input several times, so replace each text with its byte length first.
    sizes_df = materialize(
        docs.select(
            *dict.fromkeys(["doc_id", *args.by]), octet_length("text").alias("text")
        )
    )
    write_shards_with_manifest(
        docs,
        HilbertLayout.fit(sizes_df, args.by, args.shards, weight=col("text")),
        args.output,
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler that takes the session and parsed arguments."""
    parser = ArgumentParser(
        prog="starmart.llm",
        description="Prepare text, vectors and conversations for training.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_subcommand(
        handler: CommandHandler, needs_tokenizer: bool = False
    ) -> ArgumentParser:
        command = add_command(subparsers, handler)
        command.add_argument("input", help="Parquet table to read")
        command.add_argument("output", help="new folder for the result")
        if needs_tokenizer:
            command.add_argument(
                "--tokenizer",
                help=f"local file, by default $TOKENIZER_DIR/{DEFAULT_FILE}",
            )
        return command

    add_subcommand(train_quality).add_argument(
        "--labels", required=True, help="Parquet table of doc_id and quality, 0 or 1"
    )
    command = add_subcommand(filter_quality)
    command.add_argument(
        "--model", required=True, help="folder that train-quality wrote"
    )
    command.add_argument(
        "--min-score", type=float, default=0.5, help="0 keeps every document"
    )

    add_subcommand(train_language)
    command = add_subcommand(filter_language)
    command.add_argument(
        "--model", required=True, help="folder that train-language wrote"
    )
    command.add_argument(
        "--keep",
        nargs="+",
        default=[],
        metavar="LANG",
        help="by default every learned language",
    )

    add_subcommand(find_licenses)

    command = add_subcommand(dedup_texts)
    command.add_argument("--shingle-words", type=int, default=3)
    command.add_argument(
        "--max-distance",
        type=int,
        default=3,
        help="bits in which near copies may differ",
    )
    command.add_argument(
        "--groups", action="store_true", help="write every document's group instead"
    )

    command = add_subcommand(dedup_vectors)
    command.add_argument("--min-cosine", type=float, required=True)
    command.add_argument(
        "--within", metavar="COLUMN", help="link only rows that agree in this column"
    )

    command = add_subcommand(search)
    command.add_argument(
        "--queries", required=True, help="Parquet table of vec_id and embedding"
    )
    command.add_argument("--neighbours", type=int, default=5)
    command.add_argument(
        "--min-recall",
        type=float,
        help="compare with brute force, and exit with 1 below this share",
    )

    add_subcommand(encode, needs_tokenizer=True)
    add_subcommand(decode, needs_tokenizer=True)
    add_subcommand(pack_chats, needs_tokenizer=True).add_argument(
        "--pack-tokens", type=int, default=8192
    )

    command = add_subcommand(mix)
    command.add_argument(
        "--weight",
        type=assignment,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
        help="by default all equal",
    )
    command.add_argument(
        "--scale",
        type=float,
        default=1.0,
        help="tokens of the mix, as a multiple of the corpus's",
    )
    command.add_argument(
        "--max-epochs", type=int, default=1, help="how often a document may come"
    )
    command.add_argument("--block-tokens", type=int, default=2048)
    command.add_argument("--seed", type=int, default=0)

    command = add_subcommand(shard)
    command.add_argument("--shards", type=int, required=True)
    command.add_argument(
        "--by",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="the columns that readers filter on",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand in its own Spark session and return the exit status."""
    args = build_parser().parse_args(argv)
    with create_session(f"starmart.llm {args.command}") as spark, scratch_scope():
        return args.run(spark, args) or 0


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(storage.escape_glob(path))
