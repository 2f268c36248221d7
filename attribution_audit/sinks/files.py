"""Small-file and directory operations via the Hadoop FileSystem API, for any storage Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for a Spark session's Hadoop file systems, addressed by path or URL."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, sorted by name."""
        fs, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def empty_files(self, directory: str) -> list[str]:
        """Return the zero-byte files in a directory without loading the full listing into memory."""
        fs, hadoop_path = self._resolve(directory)
        listing = fs.listStatusIterator(hadoop_path)
        empty_paths = []
        while listing.hasNext():
            status = listing.next()
            if status.getLen() == 0 and status.isFile():
                empty_paths.append(status.getPath().toString())
        return empty_paths

    def create_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._resolve(source)
        if not fs.rename(hadoop_path, self._resolve(target)[1]):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def remove_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def remove_folder_at_exit(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.deleteOnExit(hadoop_path)
