"""File and directory operations on any file system that Spark can access.

`Folder` only reads and writes control data: run records, markers and single-row reports. Tables
and bulk data are always read and written by Spark tasks.
"""

import errno
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, udf

# Spark reads files up to this size as a single binary value. Larger files are hashed in chunks.
MAX_WHOLE_FILE_BYTES = 512 << 20


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        hadoop_path = self._new_path(os.fspath(location))
        self._fs = hadoop_path.getFileSystem(self._settings)
        qualified_path = self._fs.makeQualified(hadoop_path)
        self.location = qualified_path.toString()
        uri = qualified_path.toUri()
        self._local_root = uri.getPath() if uri.getScheme() == "file" else None

    def path(self, name: str = "") -> str:
        """Return the fully qualified path of `name` for Spark readers and writers."""
        return f"{self.location}/{name}" if name else self.location

    def arrow_uri(self) -> str:
        """Return the location as a percent-encoded URI for PyArrow, mapping `s3a:` to `s3:`."""
        return quote(re.sub("^s3a:", "s3:", self.location), safe=":/@")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._hadoop(name))

    def size(self) -> int:
        """Return the total size in bytes of the directory tree or file at this location."""
        return self._fs.getContentSummary(self._hadoop("")).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._hadoop(pattern)) or ())

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._hadoop(pattern))
        if not statuses:
            return []
        # Format the paths as {a,b,c} in the JVM to fetch them all in a single Py4J call.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.location}/")[1:])

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._hadoop(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Atomically create a file if absent. Exactly one concurrent writer gets True."""
        with self.draft(hidden=True) as temp_name:
            self._write(temp_name, content)
            return self.move(temp_name, name)

    def create_text(self, name: str, text: str) -> bool:
        return self.create_bytes(name, text.encode())

    @contextmanager
    def draft(self, hidden: bool = False) -> Iterator[str]:
        """Yield a unique temporary name to write to, and delete anything left there on exit."""
        name = f"{'.' if hidden else ''}draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._hadoop(name), True)

    def new_temporary(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"tallybook-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._hadoop(name))
        self._fs.deleteOnExit(self._hadoop(name))
        return name

    def move(self, name: str, new_name: str) -> bool:
        """Atomically rename a path. If the target exists, change nothing and return False."""
        if self._local_root:
            return self._move_local(self._local(name), self._local(new_name))
        target = self._hadoop(new_name)
        self._fs.mkdirs(target.getParent())
        context_cls = self._java("org.apache.hadoop.fs.FileContext")
        context = context_cls.getFileContext(target.toUri(), self._settings)
        no_overwrite = self.spark.sparkContext._gateway.new_array(
            self._java("org.apache.hadoop.fs.Options$Rename"), 0
        )
        try:
            context.rename(self._hadoop(name), target, no_overwrite)
        except Py4JJavaError:
            if self.exists(new_name):
                return False
            raise
        return True

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self, name: str):
        return self._new_path(self.path(name))

    def _local(self, name: str) -> str:
        return os.path.join(self._local_root, name)

    def _write(self, name: str, content: bytes) -> None:
        if self._local_root:
            os.makedirs(os.path.dirname(self._local(name)), exist_ok=True)
            with open(self._local(name), "xb", buffering=0) as file:
                file.write(content)
                os.fsync(file)
            return
        stream = self._fs.create(self._hadoop(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @staticmethod
    def _move_local(source: str, target: str) -> bool:
        """Move using OS calls to avoid the check-then-overwrite race in Hadoop's local rename."""
        os.makedirs(os.path.dirname(target), exist_ok=True)
        try:
            if os.path.isdir(source):
                os.rename(source, target)
            else:
                os.link(source, target)
        except OSError as error:
            if error.errno in (errno.EEXIST, errno.ENOTEMPTY):
                return False
            raise
        return True


def read_files(folder: Folder, **options) -> DataFrame:
    """Read files recursively as (path, modified_at, bytes, content), with relative paths.

    Content is read only if it is used. As in any Spark scan, names starting with _ or . are skipped.
    """
    reader = folder.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, **options
    )
    return reader.load(folder.location).selectExpr(
        f"substr(path, {len(folder.location) + 2}) AS path",
        "modificationTime AS modified_at",
        "length AS bytes",
        "content",
    )


def hash_files(folder: Folder, **options) -> DataFrame:
    """Return (path, bytes, sha256) for every file that `read_files` finds, regardless of size."""
    uri = folder.arrow_uri()

    @udf("string", useArrow=True)
    def hash_large_file(path: str) -> str:
        (fs, root), digest = FileSystem.from_uri(uri), hashlib.sha256()
        with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
            while chunk := stream.read(8 << 20):
                digest.update(chunk)
        return digest.hexdigest()

    files = read_files(folder, **options)
    is_large = col("bytes") > MAX_WHOLE_FILE_BYTES
    small_files = files.filter(~is_large).selectExpr(
        "path", "bytes", "sha2(content, 256) AS sha256"
    )
    # If there are no large files, the shuffle is empty and no Python workers are started.
    num_partitions = folder.spark.sparkContext.defaultParallelism
    large_files = (
        files.filter(is_large).select("path", "bytes").repartition(num_partitions)
    )
    return small_files.union(large_files.select("*", hash_large_file("path")))
