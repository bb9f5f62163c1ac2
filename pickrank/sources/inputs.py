"""Batch and streaming readers for the input tables, always using their declared schemas."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pickrank import schemas
from pickrank.sources.files import Folder


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(null_columns).filter(F.lit(False))


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at `path` with the schema of the given input table."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[table_name]).parquet(path)


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table from `data_dir`. With `missing_ok`, a missing table reads as empty."""
    path = table_path(data_dir, table_name)
    if missing_ok and not Folder(spark, path).exists():
        return empty_frame(spark, schemas.INPUT_SCHEMAS[table_name])
    return read_files(spark, path, table_name)


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables from `data_dir`."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition pages by ID (the first column) so that parsing uses all cores even with few input files.

    HTML compresses so well that one file split can take minutes to parse. Input with more than two
    splits per core is returned unchanged, so large archives are never shuffled.
    """
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() > 2 * num_cores:
        return pages
    return pages.repartition(num_cores, pages.columns[0])


def filter_with_file_pruning(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` to a file scan, reading only the files that contain matching rows.

    Computed predicates cannot be pushed down to Parquet, so a first pass over the predicate columns
    finds those files. The collected paths are bounded by the file listing Spark already holds.
    """
    if len(df.inputFiles()) < 2:
        return filter_fn(df)
    try:
        file_path = df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return filter_fn(df)
    matching_files = [
        row.file
        for row in filter_fn(df.withColumn("file", file_path))
        .select("file")
        .distinct()
        .collect()
    ]
    return filter_fn(df.filter(file_path.isin(matching_files)))


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of pages from `data_dir` and apply `repartition_for_parsing`."""
    return repartition_for_parsing(read_input(spark, data_dir, table_name))


def stream_files(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at `path` with the schema of the given input table."""
    # By default, Spark ignores a new file whose modification time is over a week older than the newest file's.
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir` as a stream."""
    return stream_files(spark, table_path(data_dir, table_name), table_name)


def read_saved_site(spark: SparkSession, folder: str, base_url: str) -> DataFrame:
    """Read a site saved as HTML files into the `portfolio_pages` schema.

    `historico/3/2024.html` and `historico/3/2024/index.html` map to the corresponding history URL; any
    other file maps to the base URL. A file's modification time is used as its fetch time.
    """
    files = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    url_suffix = F.regexp_extract(
        "path", r"(/historico/[^/]+/[^/]+?)(/index)?\.html\z", 1
    )
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return files.select(
        F.xxhash64("path").alias("fetch_id"),
        F.concat(F.lit(base_url.rstrip("/")), url_suffix).alias("url"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").alias("body"),
    )
