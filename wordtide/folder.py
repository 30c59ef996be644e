"""Folder operations for any file system that Spark can write to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"

# Current paths of the folders written by this process. Only these may be deleted.
_own_paths: set[str] = set()


class Folder:
    """Thin Hadoop FileSystem wrapper for the operations tables need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._opened = None

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return Folder(
            self.spark,
            (self.path if "/" in self.path else self.qualified_path()).rpartition("/")[
                0
            ],
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, hadoop_path = self._open()
        return fs.exists(hadoop_path)

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        fs, hadoop_path = self._open()
        fs.mkdirs(hadoop_path)
        return self

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        fs, hadoop_path = self._open()
        return fs.makeQualified(hadoop_path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, or 0 if it does not exist."""
        fs, hadoop_path = self._open()
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the glob pattern, relative to this folder."""
        fs, hadoop_path = (self / pattern)._open()
        depth = pattern.count("/") + 1
        matched_paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)

    def glob(self, pattern: str) -> list["Folder"]:
        """Return the direct children that match the glob pattern or contain a match, sorted by name."""
        return [
            self / name
            for name in sorted(
                {path.partition("/")[0] for path in self.matches(pattern)}
            )
        ]

    def complete_children(self) -> list["Folder"]:
        """Return the subfolders with a ``_SUCCESS`` marker from a completed ``write``."""
        return self.glob(f"*/{SUCCESS_MARKER}")

    def rename(self, target: "Folder") -> None:
        """Rename the folder, atomically if the file system supports it."""
        fs, hadoop_path = self._open()
        if not fs.rename(hadoop_path, target._open()[1]):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        if self.is_own():
            _own_paths.add(target.path)
        else:
            _own_paths.discard(target.path)
        _own_paths.discard(self.path)

    def read(self, schema: StructType) -> DataFrame:
        """Read the folder's Parquet files with the given schema."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write(
        self,
        df: DataFrame,
        *partition_by: str,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        """Write ``df`` to this folder, which must not exist yet, and add a ``_SUCCESS`` marker on completion."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        _own_paths.add(self.path)
        writer = df.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(self.path, file_format, partitionBy=list(partition_by) or None)

    def is_own(self) -> bool:
        """Return whether this process wrote the folder or one of its ancestors."""
        parts = self.path.split("/")
        return any(
            "/".join(parts[:depth]) in _own_paths for depth in range(1, len(parts) + 1)
        )

    def discard(self) -> None:
        """Delete the folder recursively. Only the process that wrote a folder may delete it."""
        if self.path not in _own_paths:
            raise PermissionError(f"{self.path} was not written by this run")
        fs, hadoop_path = self._open()
        fs.delete(hadoop_path, True)
        _own_paths.discard(self.path)

    def _open(self):
        if self._opened is None:
            hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
                self.path
            )
            self._opened = (
                hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
                hadoop_path,
            )
        return self._opened
