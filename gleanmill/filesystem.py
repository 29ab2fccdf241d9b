"""Directory listings and marker files on any Hadoop-compatible filesystem."""

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the default filesystem if the path omits one."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._store.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file via a temp file and rename, so readers never see a partial write."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_path = self._path.suffix(f".{self._jvm.java.util.UUID.randomUUID()}.draft")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._store.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")


class ManagedDirectory(Location):
    """A new directory created on construction. These are the only paths this module can delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._store.mkdirs(self._path)

    def remove(self) -> None:
        self._store.cancelDeleteOnExit(self._path)
        self._store.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._store.deleteOnExit(self._path)
