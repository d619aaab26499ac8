"""Directory listing and small-file I/O through the Hadoop file systems configured for Spark."""

import re

from pyspark.sql import SparkSession

_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on any file system that Spark can write to. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._make_path = self._java("hadoop.fs.Path")
        self._files = self._make_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.{class_name}")

    def _at(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._at("")).toUri().toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        return self._files.getFileStatus(self._at(name)).getLen()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob, or `[]` if the directory is missing."""
        statuses = self._files.globStatus(
            self._make_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("commons.lang3.ArrayUtils").toString(paths)
        prefix = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{joined_paths[1:-1]}".split(f",{prefix}/")[1:])

    def make(self, subdir: str) -> None:
        self._files.mkdirs(self._at(subdir))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small UTF-8 file. An existing file is never overwritten."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def partition_name(self, column: str, value: str) -> str:
        """Return the partition directory name that Spark's `partitionBy` uses for this value."""
        return f"{column}={_PARTITION_ESCAPE_PATTERN.sub(lambda m: f'%{ord(m[0]):02X}', value)}"
