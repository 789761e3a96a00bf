"""Basic file operations on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by path or URI and accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def is_folder(self, name: str = "") -> bool:
        return self._fs.isDirectory(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(subfolder):
            return []
        entries = self._fs.listStatus(self._child(subfolder))
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def highest_number(self, subfolder: str) -> int:
        """Return the highest number among a subfolder's consecutive files ``1.json``, ``2.json``, etc., or 0 if none."""
        highest, step = 0, 1
        while step:
            if self.exists(f"{subfolder}/{highest + step}.json"):
                highest, step = highest + step, step * 2
            else:
                step //= 2
        return highest

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        target_path = self._child(name)
        temp_path = self._to_path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A directory created on construction and deleted by ``remove`` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._child(""))
        self._fs.deleteOnExit(self._child(""))

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._child(""))
        self._fs.delete(self._child(""), True)
