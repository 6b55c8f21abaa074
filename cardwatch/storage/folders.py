"""Directory operations through the Hadoop FileSystem API, supporting any store that Spark can write to."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


class Folder:
    """A directory on a shared file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return sorted entry names, fetched from the JVM in bulk, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        paths = _java_class(self._spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = (
            _java_class(self._spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._hadoop_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else"
            )

    def create_temporary(self) -> None:
        """Create the directory and delete it on application exit. Raise FileExistsError if it already exists."""
        self._create(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its name and delete it on exit."""
        name = f"step-{uuid4().hex}"
        subfolder_path = self._hadoop_path(self._path, name)
        self._create(subfolder_path)
        try:
            yield name
        finally:
            self._files.delete(subfolder_path, True)

    def _create(self, path) -> None:
        if self._files.exists(path):
            raise FileExistsError(path.toString())
        self._files.mkdirs(path)


def load_listed(reader: DataFrameReader, paths_df: DataFrame) -> DataFrame | None:
    """Load the files listed in `paths_df`, or return None if it is empty.

    The collected paths stay in the JVM, where Spark already holds the file list for every scan.
    """
    spark = paths_df.sparkSession
    jvm_paths = getattr(paths_df._jdf, "as")(
        _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    ).collect()
    return DataFrame(reader._jreader.load(jvm_paths), spark) if len(jvm_paths) else None


@cache
def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
