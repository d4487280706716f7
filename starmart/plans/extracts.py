"""Locate, read and fingerprint the raw CSV extracts under an input root."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, struct, xxhash64

from starmart.model.cleaning import clean_orders
from starmart.model.star import StarModel
from starmart.runtime import run_concurrently
from starmart.schemas import BUILD_SOURCES, RAW_SCHEMAS
from starmart.sources import storage
from starmart.sources.csv_files import find_sources, read_csv_by_header

logger = logging.getLogger(__name__)

# A single task takes minutes to read an unsplittable file of this size.
LARGE_FILE_BYTES = 2 * 1024**3


@dataclass(frozen=True)
class ExtractLayout:
    """File layout of the extracts under an input root.

    By default, each extract is read from the folder, file or numbered files named after it; ``file_names`` overrides
    this. Extracts in ``single_line`` must have no line breaks inside fields, which lets Spark split their files.
    """

    file_names: Mapping[str, str] = field(default_factory=dict)
    single_line: Collection[str] = ()

    def __post_init__(self) -> None:
        if unknown := sorted(
            {*self.file_names, *self.single_line} - set(BUILD_SOURCES)
        ):
            raise ValueError(f"{unknown} are not among the extracts {BUILD_SOURCES}")

    def paths(self, spark: SparkSession, root: str) -> dict[str, list[str]]:
        """Return the input paths of each extract."""
        overrides = {
            name: [storage.join(root, file_name)]
            for name, file_name in self.file_names.items()
        }
        source_paths = find_sources(spark, root) | overrides
        return {
            name: source_paths.get(name, [storage.join(root, name)])
            for name in BUILD_SOURCES
        }


STANDARD_LAYOUT = ExtractLayout()


def open_extracts(
    spark: SparkSession, root: str, layout: ExtractLayout = STANDARD_LAYOUT
) -> StarModel:
    """Return a star model over the eight extracts, with all columns read as strings.

    Columns are matched by name against each file's own header, and missing columns are null. A missing extract fails
    here, before anything is written.
    """
    paths = layout.paths(spark, root)

    def read_extract(name: str) -> DataFrame:
        return read_csv_by_header(
            spark, paths[name], RAW_SCHEMAS[name].names, name not in layout.single_line
        )

    extracts = dict(
        zip(BUILD_SOURCES, run_concurrently(spark, read_extract, BUILD_SOURCES))
    )
    return StarModel(extracts.__getitem__)


def fingerprint(
    spark: SparkSession, root: str, layout: ExtractLayout = STANDARD_LAYOUT
) -> str:
    """Hash the paths, sizes and modification times of the extract files without reading their contents.

    Logs a warning if an unsplittable file exceeds ``LARGE_FILE_BYTES``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths = layout.paths(spark, root)

    def list_files(names: Collection[str]) -> DataFrame:
        return reader.load(
            [storage.escape_glob(path) for name in names for path in paths[name]]
        )

    unsplittable = list_files(set(BUILD_SOURCES) - set(layout.single_line)).withColumn(
        "whole", struct("length", "path")
    )
    files = unsplittable.unionByName(
        list_files(set(layout.single_line)), allowMissingColumns=True
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    digest, largest = files.agg(F.hex(bit_xor(file_hash)), F.max("whole")).first()
    if largest and largest.length > LARGE_FILE_BYTES:
        logger.warning(
            "%s is read by one task; deliver it in parts, or declare it single-line",
            largest.path,
        )
    return digest


def read_order_extracts(
    spark: SparkSession, folder: str, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Read and clean orders from CSV files with differing schemas.

    ``optional_columns`` are read as strings and are null for files that lack them.
    """
    raw_orders = read_csv_by_header(
        spark, folder, [*RAW_SCHEMAS["raw_orders"].names, *optional_columns]
    )
    return clean_orders(raw_orders, *optional_columns)
