"""File system operations not covered by Spark's readers and writers, for any Hadoop URI."""

import re
from collections.abc import Iterator
from itertools import compress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_PAGE_SIZE = 50_000
_FILE_STATUS_GETTERS = ("getLen", "getModificationTime")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file listing parallelism; Spark defaults to one task per path."""
    parallelism = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a recursive file stream reader without Spark's default one-week file age limit."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


class FileSystem:
    """Wrapper for the file system at `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def files(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """Yield the name, size and modification time (epoch ms) of each file directly in `folder`.

        Results are fetched from the JVM in pages, as one delimited string per property, because a
        Py4J call per file would take far longer than the listing itself.
        """
        if not self.exists(folder):
            raise FileNotFoundError(f"There is no folder {folder}")
        commons = self._gateway.jvm.org.apache.commons
        collections4 = commons.collections4
        join = commons.lang3.StringUtils.join
        collect = collections4.CollectionUtils.collect
        invoker = collections4.TransformerUtils.invokerTransformer

        def fetch_property(values: JavaObject, *getters: str) -> list[str]:
            for getter in getters:
                values = collect(values, invoker(getter))
            return join(values, "/").split("/")

        statuses = collections4.IteratorUtils.getIterator(
            self._fs.listStatus(self._path(folder))
        )
        for page in collections4.ListUtils.partition(
            collections4.IteratorUtils.toList(statuses), _PAGE_SIZE
        ):
            sizes, mtimes = (
                map(int, fetch_property(page, name)) for name in _FILE_STATUS_GETTERS
            )
            entries = zip(fetch_property(page, "getPath", "getName"), sizes, mtimes)
            yield from compress(
                entries, (flag == "true" for flag in fetch_property(page, "isFile"))
            )

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def folders(self, folder: str) -> list[str]:
        """Return the sorted names of the immediate subfolders of `folder`."""
        statuses = self._fs.listStatus(self._path(folder))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_absent(self, folder: str, target: str) -> bool:
        """Atomically rename a non-empty folder; return False if another writer created `target`."""
        source_path = self._path(folder)
        target_path = self._path(target)
        try:
            if self._fs.getScheme() == "file":
                # Hadoop's local rename falls back to copying into an existing target.
                if not self._fs.pathToFile(source_path).renameTo(
                    self._fs.pathToFile(target_path)
                ):
                    raise OSError(f"Cannot rename {folder} to {target}")
            else:
                context = self._hadoop.FileContext.getFileContext(
                    self._fs.getUri(), self._conf
                )
                no_options = self._gateway.new_array(self._hadoop.Options.Rename, 0)
                context.rename(source_path, target_path, no_options)
        except (OSError, Py4JJavaError):
            if self.exists(target) and self.exists(folder):
                return False
            raise
        return True

    def remove(self, folder: str) -> None:
        path = self._path(folder)
        self._fs.delete(path, True)
        self._fs.cancelDeleteOnExit(path)

    def make_temporary(self, folder: str) -> None:
        """Create a folder and mark it for deletion when the application exits."""
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
