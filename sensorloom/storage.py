"""Shared storage: reliable checkpoints, working folders and small metadata files.

All access goes through the Hadoop FileSystem API, so HDFS, object stores and local folders behave consistently.
"""

import tempfile
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sensorloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage.

    Later actions read the same rows without recomputation, even after executor loss.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def snapshot(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet so that later reads benefit from column pruning."""
    spark = df.sparkSession
    folder = new_folder_path(spark, prefix)
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


class Files:
    """Reads and writes the small text files that describe runs, models and table versions."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def address(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves identically on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Sorted names in ``folder`` without the hidden ones; none if the folder does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def input_bytes(self, df: DataFrame) -> int:
        """Return the total size of the input files of ``df``. Makes one lookup per file, so avoid it for many files."""
        input_paths = [
            self._path(self._jvm.java.net.URI(uri)) for uri in df.inputFiles()
        ]
        return sum(
            path.getFileSystem(self._configuration).getFileStatus(path).getLen()
            for path in input_paths
        )

    def read(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def move(self, path: str, destination: str) -> None:
        """Rename a file or folder. An existing ``destination`` is never overwritten."""
        (fs, source_path), target_path = self._locate(path), self._path(destination)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"Cannot move {path} to {destination}")

    def write_once(
        self, folder: str, write_fn: Callable[[str], None]
    ) -> tuple[str, bool]:
        """Run ``write_fn`` on a new subfolder unless an earlier attempt completed. Interrupted attempts are ignored.

        Returns the committed subfolder and whether this call wrote it.
        """
        commit_marker = f"{folder}/finished"
        if is_new := not self.exists(commit_marker):
            attempt_id = uuid.uuid4().hex
            write_fn(f"{folder}/{attempt_id}")
            self.create(commit_marker, attempt_id)
        return f"{folder}/{self.read(commit_marker)}", is_new

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
