"""Shared storage utilities for scratch directories and small files such as manifests, scripts and progress markers."""

import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


class Storage:
    """A wrapper around the Hadoop FileSystem API for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, in the form the catalog reports locations."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> set[str]:
        """Return the entry names directly under ``directory``, or an empty set if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return set()
        return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the full path of each file matching a glob pattern to its size in bytes."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path) or ()
        return {
            status.getPath().toString(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def data_file_sizes(self, directory: str) -> Iterator[int]:
        """Yield the size in bytes of each file directly under ``directory``, excluding files Spark skips by name."""
        fs, hadoop_path = self._locate(directory)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            name = status.getPath().getName()
            if (
                not name.startswith(("_", "."))
                and not name.endswith("._COPYING_")
                and status.isFile()
            ):
                yield status.getLen()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode("utf-8-sig")

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Raises ``FileExistsError`` rather than overwriting an existing one."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{path} already exists")
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, path: str, new_path: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        fs, hadoop_path = self._locate(path)
        destination = self._path_class(new_path)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(hadoop_path, destination):
            raise OSError(f"cannot move {path} to {new_path}")


class UniqueFolder(Storage):
    """A uniquely named directory under ``parent``.

    This is the only kind of path the library ever deletes, so data from other runs cannot be lost.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str = ""):
        super().__init__(spark)
        self.path = f"{parent.rstrip('/')}/{generate_unique_name()}" + (
            f"-{label}" if label else ""
        )

    def remove(self, keep: Collection[str] = ()) -> None:
        """Delete the directory recursively, preserving any paths in ``keep`` and their parent directories."""
        self._remove(self.path, keep)

    def _remove(self, path: str, keep: Collection[str]) -> None:
        if path in keep:
            return
        if nested_keep_paths := {
            keep_path for keep_path in keep if keep_path.startswith(f"{path}/")
        }:
            for name in self.names(path):
                self._remove(f"{path}/{name}", nested_keep_paths)
        else:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)


def generate_unique_name() -> str:
    """Generate a unique name that sorts chronologically and is valid for both directories and catalog entries."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, which the cluster names in ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablehaul-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new path in the shared scratch directory, for data that must outlive the call that writes it."""
    return UniqueFolder(spark, get_scratch_root(spark), label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new path in the shared scratch directory and delete it recursively on exit."""
    scratch_dir = UniqueFolder(spark, get_scratch_root(spark), label)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


@contextmanager
def written(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in shared storage until the context exits, so it survives executor loss."""
    with scratch_folder(rows.sparkSession, label) as scratch_path:
        rows.write.parquet(scratch_path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def computed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch directory, preserving row order."""
    sc = rows.sparkSession.sparkContext
    scratch_root = get_scratch_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root)
    return rows.checkpoint()
