"""Export rows as delimited files for a bulk loader, and list the files in a manifest."""

import json
import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, length, lit, replace

from tablehaul.errors import DelimiterCollision
from tablehaul.functions.fields import EXTRACT_FORMAT, TextFormat
from tablehaul.operators.lines import serialise_rows
from tablehaul.storage import UniqueFolder, Storage

# Gzip is not splittable, so cap the file size to limit how much a single task has to read.
ROWS_PER_FILE = 2_000_000
# Extracts are read once, so favor speed: this level takes half the time of the default for about 14% more bytes.
GZIP_LEVEL = "BEST_SPEED"
EXPORT_FILE_PATTERN = re.compile(r"part-.*\.txt(\.gz)?|_SUCCESS")


@dataclass(frozen=True)
class Extract:
    """A published export: its directory, the full path of each data file, and its row count."""

    folder: str
    files: Sequence[str]
    row_count: int


@dataclass(frozen=True)
class Manifest:
    """The URL and content of a manifest file."""

    url: str
    content: dict


@dataclass(frozen=True)
class ExtractArea:
    """The storage location and file format of an environment's extracts."""

    root: str
    environment: str = "default"
    text_format: TextFormat = EXTRACT_FORMAT

    def folder(self, table_name: str) -> str:
        return posixpath.join(self.root, self.environment, table_name.replace(".", "-"))

    def export(self, df: DataFrame, table_name: str) -> Extract:
        return export_rows(df, self.folder(table_name), self.text_format)


def export_rows(
    df: DataFrame,
    output_dir: str,
    text_format: TextFormat = EXTRACT_FORMAT,
    rows_per_file: int = ROWS_PER_FILE,
) -> Extract:
    """Write ``df`` in one parallel pass, and move the files to ``output_dir`` once the write completes.

    A previous export is moved to the sibling ``_replaced`` directory. A directory with any other content is
    rejected. Unquoted text has no escaping, so values containing the delimiter raise ``DelimiterCollision``.
    """
    storage = Storage(df.sparkSession)
    output_dir = storage.qualify(output_dir)
    parent_dir, dir_name = posixpath.split(output_dir)
    if unexpected_files := [
        filename
        for filename in storage.names(output_dir)
        if not EXPORT_FILE_PATTERN.fullmatch(filename)
    ]:
        raise ValueError(
            f"{output_dir} holds {unexpected_files[0]}, which is not part of an earlier export"
        )

    lines_df = serialise_rows(df, text_format)
    observation = Observation()
    delimiter_count = length("line_text") - length(
        replace("line_text", lit(text_format.delimiter))
    )
    # Delimiters inside quoted values are safe, and sanitization has already removed all tabs.
    can_collide = not text_format.quoted and text_format.delimiter != "\t"
    has_collision = delimiter_count >= len(df.columns) if can_collide else lit(False)
    lines_df = lines_df.observe(
        observation, count("*").alias("rows"), count_if(has_collision).alias("clashes")
    )

    draft_dir = UniqueFolder(df.sparkSession, f"{parent_dir}/_drafts", dir_name)
    writer = lines_df.write.option("maxRecordsPerFile", rows_per_file).option(
        "zlib.compress.level", GZIP_LEVEL
    )
    try:
        writer.text(draft_dir.path, compression="gzip" if text_format.gzip else "none")
        metrics = observation.get
        if metrics["clashes"]:
            raise DelimiterCollision(text_format.delimiter, metrics["clashes"])
    except Exception:
        draft_dir.remove()
        raise

    files = sorted(
        f"{output_dir}/{filename}"
        for filename in storage.names(draft_dir.path)
        if filename.startswith("part-")
    )
    if storage.exists(output_dir):
        storage.move(
            output_dir,
            UniqueFolder(df.sparkSession, f"{parent_dir}/_replaced", dir_name).path,
        )
    storage.move(draft_dir.path, output_dir)
    return Extract(output_dir, files, metrics["rows"])


def write_manifest(
    spark: SparkSession, files: Sequence[str], output_dir: str, name: str | None = None
) -> Manifest:
    """Write a manifest that lists ``files`` as mandatory. ``name`` defaults to the current UTC timestamp."""
    name = name or f"{datetime.now(UTC):%Y%m%d-%H%M%S%f}"
    content = {
        "entries": [{"url": url, "mandatory": True} for url in dict.fromkeys(files)]
    }
    storage = Storage(spark)
    manifest = Manifest(storage.qualify(posixpath.join(output_dir, name)), content)
    storage.write_text(manifest.url, json.dumps(content))
    return manifest
