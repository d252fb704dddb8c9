"""Small file operations on any file system available through the cluster's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``. For metadata only, never table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """List the names in a folder, sorted and excluding hidden and metadata files."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid4().hex}.pending")
        self._write(temp_path, content, overwrite=False)
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def rewrite_text(self, path: str, text: str) -> None:
        """Write a small file at a well-known path, overwriting any existing content."""
        self._write(self._path(path), text.encode(), overwrite=True)

    def new_folder(self, parent: str, prefix: str, digits: int = 32) -> "OwnFolder":
        """Reserve a uniquely named folder under ``parent`` that the caller owns and may delete."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex[:digits]}"
        return OwnFolder(path, self._system, self._path(path))

    def _write(self, hadoop_path, content: bytes, overwrite: bool) -> None:
        stream = self._system.create(hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()


class OwnFolder:
    """A folder owned by this process. The library never deletes any other kind of path."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._system = hadoop_fs
        self._handle = hadoop_path

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the folder, or only the given child."""
        self._system.delete(
            self._handle.suffix(f"/{child}") if child else self._handle, True
        )

    def remove_on_exit(self) -> None:
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)
