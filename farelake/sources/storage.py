"""File and directory operations on any storage accessible to the Spark session: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """Wrapper for the Hadoop file system containing ``root``. Handles paths and small control files, not ride data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        qualified_path = self._fs.makeQualified(self._path(root))
        self.root = qualified_path.toString().rstrip("/")
        self.root_path = qualified_path.toUri().getPath().rstrip("/")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def resolve(self, folder: str) -> tuple[str, str, str]:
        """Return the scheme, authority and path of an existing directory, resolved through any mount table."""
        uri = self._fs.resolvePath(self._path(folder)).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/")

    def setting(self, key: str) -> str | None:
        """Return a value from the file system's Hadoop configuration."""
        return self._fs.getConf().get(key)

    def has_files(self, folder: str) -> bool:
        """Return whether the directory contains a file at any depth. Listing stops at the first file."""
        return (
            self.exists(folder)
            and self._fs.listFiles(self._path(folder), True).hasNext()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the lexicographically last glob match, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._text.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)

    def move_into_place(self, source_dir: str, target_dir: str) -> None:
        """Move a fully written directory of files to its final path. Retrying completes an interrupted move."""
        if not self.exists(source_dir):
            return
        if self.exists(target_dir):
            # Object stores rename file by file, so a crash can leave files in both directories.
            remaining_names = set(self.names(source_dir)) - set(self.names(target_dir))
            moves = [
                (f"{source_dir}/{name}", f"{target_dir}/{name}")
                for name in remaining_names
            ]
        else:
            self.make_folder(target_dir.rpartition("/")[0])
            moves = [(source_dir, target_dir)]
        for source, destination in moves:
            if not self._fs.rename(self._path(source), self._path(destination)):
                raise OSError(f"could not move {source} to {destination}")

    def stream_source(self, path: str) -> str:
        """Return a valid file stream source path, converting a single file to a glob or creating a missing directory."""
        if self._fs.isFile(self._path(path)):
            parent, _, name = path.rpartition("/")
            return f"{parent}/{{{name}}}"
        self.make_folder(path)
        return path


class TemporaryFolder(Storage):
    """A uniquely named temporary directory, deleted by ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/farelake-{uuid4().hex}")
        self.make_folder(self.root)
        self._fs.deleteOnExit(self._path(self.root))

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path(self.root))
        self._fs.delete(self._path(self.root), True)
