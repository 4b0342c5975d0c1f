"""File utilities for any Hadoop-compatible file system accessible to Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(path)
        self._fs = self._root.getFileSystem(self._context._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the caller's default file system."""
        return self._fs.makeQualified(self._root).toString()

    def is_on_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._child(name))

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, non-recursively."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def size_of(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getLen()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small file atomically by writing to a temporary name and renaming it."""
        temp_name = f".{name}.draft"
        stream = self._fs.create(self._child(temp_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory on the same file system to `name`, which must not exist."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._fs.rename(self._hadoop.Path(source), self._child(name)):
            raise OSError(f"could not move {source} to {self.path}/{name}")

    def replace_file(self, source: str, name: str) -> None:
        """Move a file on the same file system to `name`, overwriting any existing file."""
        rename_enum = self._hadoop.Options.Rename
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_ctx = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_ctx.rename(self._hadoop.Path(source), self._child(name), options)

    def _child(self, name: str):
        return self._hadoop.Path(self._root, name)


class NewFolder(Folder):
    """A directory created by this process at an unused path, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._fs.exists(self._root):
            raise FileExistsError(path)
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._root, True)


class TemporaryFolder(NewFolder):
    """A temporary directory, deleted when its `with` block exits or Spark shuts down."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.deleteOnExit(self._root)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()
        self._fs.cancelDeleteOnExit(self._root)
