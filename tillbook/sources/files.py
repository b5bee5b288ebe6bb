"""Small text file I/O and directory listings on any file system configured for Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        root = self._hadoop.Path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry in the folder."""
        return f"{self._root}/{name}"

    def names(self, subfolder: str) -> list[str]:
        """List a subfolder's entries in sorted order, excluding hidden ones."""
        path = self._hadoop.Path(self.path(subfolder))
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._hadoop.Path(self.path(name)))

    def change_extension(self, subfolder: str, old_ext: str, new_ext: str) -> None:
        """Change the extension of the newly written files in a subfolder."""
        hadoop_path = self._hadoop.Path
        parent = self.path(subfolder)
        for name in self.names(subfolder):
            target = hadoop_path(parent, name.replace(f".{old_ext}", f".{new_ext}"))
            if not self._files.rename(hadoop_path(parent, name), target):
                raise OSError(f"{parent}/{name} could not be renamed")

    def read_text(self, name: str) -> str:
        """Read a small text file fully into memory."""
        stream = self._files.open(self._hadoop.Path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._hadoop.Path(self.path(name))
        temp_path = self._hadoop.Path(target.getParent(), f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path(name)} was written by another job")
