"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way as in `spark.read`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        # Copy to avoid building a new Hadoop configuration, which takes longer than most file operations.
        child = copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def folder_names(self) -> list[str]:
        """Return the sorted names of immediate subdirectories, or an empty list if the path does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def names(self) -> list[str]:
        """Return the names of files and directories directly under this path, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename this file or directory. Fails if `target` already exists."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self.path} to {target.path}")

    def move(self, target: "Location") -> None:
        """Rename to `target`, creating its parent directories if needed."""
        self._file_system.mkdirs(target._path.getParent())
        self.rename(target)

    def delete(self) -> None:
        """Recursively delete this path. Use only on paths that the caller created."""
        self._file_system.delete(self._path, True)
