"""File listing, renaming and small text file I/O on any file system Spark is configured for."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return a file's size in bytes, given its URL-encoded path from `DataFrame.inputFiles`."""
        return self._fs.getFileStatus(self._path(unquote(path))).getLen()

    def folder_size(self, directory: str) -> int:
        """Return the total size in bytes of all files under `directory`."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def uri(self, path: str) -> str:
        """Return the fully qualified, URL-encoded URI that executors can use to open `path` with Arrow."""
        qualified_uri = self._fs.makeQualified(self._path(path)).toUri()
        scheme = {"s3a": "s3"}.get(qualified_uri.getScheme(), qualified_uri.getScheme())
        return f"{scheme}://{qualified_uri.getAuthority() or ''}{quote(qualified_uri.getPath())}"

    def subfolders(self, directory: str) -> list[str]:
        """Return the names of the immediate subdirectories of `directory`."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
            if entry.isDirectory()
        ]

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to `directory`."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._path(f"{directory}/{pattern}")) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def last(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches `pattern`, or None if there is no match."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, failing if `target` already exists."""
        destination = self._path(target)
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise FileExistsError(f"could not rename {source} to {target}")
