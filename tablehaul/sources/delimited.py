"""Read delivered text files as lines tagged with their source file.

A line's ``file_url`` is the path of its file. A large delivery may instead arrive as part files in a directory
named ``file_url=<escaped url>``; the parts are read in parallel and treated as a single file.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    struct,
    substring_index,
    unhex,
    when,
)

from tablehaul.functions.fields import TextFormat
from tablehaul.storage import Storage, written

LARGE_FILE_BYTES = 512 * 2**20

# Matches hidden file names, excluding _SUCCESS markers and .crc checksum files.
_HIDDEN_DATA_FILE_PATTERN = r"(?!_SUCCESS$|.*\.crc$)[_.].*"

Paths = str | Sequence[str]


def read_lines(spark: SparkSession, paths: Paths, text_format: TextFormat) -> DataFrame:
    """Read ``file_url`` and ``line_text`` for every line, including blank ones, from files, directories or globs.

    Gzip is not splittable, so the lines are rebalanced across partitions if a gzip file is large.
    """
    lines_df = scan_lines(spark, paths, text_format)
    return (
        spread(lines_df)
        if text_format.gzip and has_large_file(spark, paths)
        else lines_df
    )


def scan_lines(spark: SparkSession, paths: Paths, text_format: TextFormat) -> DataFrame:
    """Read lines like ``read_lines``, but without rebalancing. A corrupt file raises an error."""
    lines_df, path_col = _scan_text_files(spark, _as_path_list(paths), text_format)
    return lines_df.select(
        _file_url(lines_df, path_col), col("value").alias("line_text")
    )


def find_hidden_files(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the non-empty files in or matching ``paths`` that Spark skips because of a ``_`` or ``.`` prefix."""
    storage, file_sizes = Storage(spark), {}
    for path in _as_path_list(paths):
        file_sizes |= storage.sizes(f"{path}/[_.]*")
        if re.match(r"[*?\[{_.]", posixpath.basename(path)):
            file_sizes |= storage.sizes(path)
    return sorted(
        path
        for path, size in file_sizes.items()
        if size and re.fullmatch(_HIDDEN_DATA_FILE_PATTERN, posixpath.basename(path))
    )


def _as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _scan_text_files(
    spark: SparkSession, paths: list[str], text_format: TextFormat
) -> tuple[DataFrame, Column]:
    """Return a text DataFrame over ``paths`` and a column expression for each line's original file path.

    Spark infers compression from the file extension, so gzip files without a ``.gz`` extension are read
    through a Hadoop ViewFs mount table that adds one. The files are neither copied nor renamed.
    """
    lines_df = spark.read.option("ignoreCorruptFiles", False).text(paths)
    path_col = col("_metadata.file_path")
    gzip_files = lines_df.inputFiles() if text_format.gzip else []
    if all(url.endswith(".gz") for url in gzip_files):
        return lines_df, path_col
    # Each link name is the hex-encoded file path, in the form Spark would report it.
    mount_table = uuid.uuid4().hex
    links = {
        f"/{url.replace(':///', ':/', 1).encode().hex()}.gz": url for url in gzip_files
    }
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link.{link}": url
        for link, url in links.items()
    }
    lines_df = spark.read.options(ignoreCorruptFiles=False, **mount_options).text(
        [f"viewfs://{mount_table}{link}" for link in links]
    )
    return lines_df, unhex(substring_index("_metadata.file_name", ".", 1)).cast(
        "string"
    )


def escape_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob characters in file paths. Raises ``ValueError`` for hidden files, which Spark would skip."""
    if hidden_paths := [
        path for path in paths if posixpath.basename(path).startswith(("_", "."))
    ]:
        raise ValueError(
            f"Spark does not read files whose names start with '_' or '.', such as {hidden_paths[0]}"
        )
    return [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path) for path in paths]


def select_line_columns(lines_df: DataFrame) -> DataFrame:
    """Select ``file_url`` and ``line_text`` from a batch or streaming text source."""
    return lines_df.select(
        _file_url(lines_df, col("_metadata.file_path")), col("value").alias("line_text")
    )


def list_delivered_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``file_url``, storage ``path`` and ``file_id`` of each non-empty file without opening it."""
    files_df = spark.read.load(directory, format="binaryFile")
    path_col = col("_metadata.file_path")
    return files_df.select(
        _file_url(files_df, path_col), "path", path_col.alias("file_id")
    )


def read_delivered_lines(
    spark: SparkSession, paths: Sequence[str], text_format: TextFormat
) -> DataFrame:
    """Read the lines of selected files from ``list_delivered_files``, tagging each line with its ``file_id``."""
    lines_df, path_col = _scan_text_files(spark, escape_paths(paths), text_format)
    lines_df = lines_df.select(
        path_col.alias("file_id"), col("value").alias("line_text")
    )
    return (
        spread(lines_df)
        if text_format.gzip and has_large_file(spark, escape_paths(paths))
        else lines_df
    )


def has_large_file(spark: SparkSession, paths: Paths) -> bool:
    """Return whether any file is too large to parse in a single task. Only file sizes are read."""
    files_df = spark.read.load(_as_path_list(paths), format="binaryFile")
    return files_df.filter(col("length") > LARGE_FILE_BYTES).count() > 0


def spread(lines_df: DataFrame) -> DataFrame:
    """Rebalance lines across partitions so that the single task reading a gzip file only has to decompress it."""
    return (
        lines_df.withColumn("_turn", monotonically_increasing_id())
        .hint("rebalance", "_turn")
        .drop("_turn")
    )


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add each line's file block (``_block``) and position (``_position``) to the output of ``scan_lines``."""
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    return lines_df.withColumns(
        {"_block": block, "_position": monotonically_increasing_id()}
    )


@contextmanager
def numbered_rejects(checked: DataFrame) -> Iterator[DataFrame]:
    """Yield the rejected lines with their ``line_no``, given the output of ``with_line_positions`` and ``parse_lines``.

    To avoid sorting whole files, valid lines are aggregated to one count per block. A rejected line's
    number is its position within its block plus the line count of the preceding blocks.
    """
    reject = when(
        isnotnull("reason"), struct("_position", "line_text", "field_count", "reason")
    )
    agg_exprs = F.min("_position").alias("start"), count("*").alias("lines")
    with written(
        checked.groupBy("file_url", "_block", reject.alias("reject")).agg(*agg_exprs),
        "rejects",
    ) as summary_df:
        blocks_df = summary_df.groupBy("file_url", "_block").agg(
            F.min("start").alias("start"), F.sum("lines").alias("lines")
        )
        preceding_lines = F.sum("lines").over(
            Window.partitionBy("file_url").orderBy("_block")
        ) - col("lines")
        offsets_df = blocks_df.select(
            "_block", (preceding_lines - col("start") + 1).alias("offset")
        )
        line_no = (col("reject._position") + col("offset")).alias("line_no")
        rejects_df = summary_df.filter(isnotnull("reject")).join(offsets_df, "_block")
        yield rejects_df.select(
            "file_url",
            line_no,
            "reject.line_text",
            "reject.field_count",
            "reject.reason",
        )


def _file_url(df: DataFrame, path_col: Column) -> Column:
    return (
        col("file_url").cast("string") if "file_url" in df.columns else path_col
    ).alias("file_url")
