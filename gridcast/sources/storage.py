"""File operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from hashlib import sha256
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import SparkSession

_MAX_OPEN_FILES = 16


class StoredFile(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    changed_at: int

    @property
    def name(self) -> str:
        """The file's base name."""
        return self.path.rpartition("/")[2]


class Storage:
    """File system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, without ``..`` or a trailing slash."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def mounted(self, path: str) -> str | None:
        """Return the local file system path, or None if the scheme is not ``file``."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def data_files(self, path: str, pattern: str | None = None) -> list[StoredFile]:
        """Recursively list the files in ``path``, or in its entries that match ``pattern``.

        Results are sorted by path. Like Spark's readers, this skips names that start with a dot or
        an underscore.
        """
        fs, hadoop_path = self._locate(path)
        if pattern:
            pending = list(fs.globStatus(self._path(hadoop_path, pattern)) or ())
        else:
            pending = list(fs.listStatus(hadoop_path))
        files = []
        while pending:
            status = pending.pop()
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending += fs.listStatus(status.getPath())
            else:
                files.append(
                    StoredFile(
                        entry_path, status.getLen(), status.getModificationTime()
                    )
                )
        return sorted(files)

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when a file is added, removed, renamed or modified."""
        return f"{self.qualified(path)} {sha256(repr(self.data_files(path)).encode()).hexdigest()}"

    def first_lines(self, paths: Sequence[str]) -> list[str]:
        """Return the first non-blank line of each text file, decompressing it if needed."""
        codecs = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        buffered = self._jvm.java.io.BufferedReader
        decoder = self._jvm.java.io.InputStreamReader

        def read_first_line(path: str) -> str:
            fs, hadoop_path = self._locate(path)
            codec = codecs.getCodec(hadoop_path)
            stream = fs.open(hadoop_path)
            decompressed = codec.createInputStream(stream) if codec else stream
            with closing(buffered(decoder(decompressed, "UTF-8"))) as reader:
                return next(
                    (line for line in iter(reader.readLine, None) if line.strip()), ""
                )

        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            return list(pool.map(read_first_line, paths))

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(
        self, path: str, head: str, parts: Sequence[str] = (), tail: str = ""
    ) -> None:
        """Concatenate ``head``, the contents of the ``parts`` files and ``tail`` into one file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as output:
            output.write(bytearray(head.encode()))
            for part in parts:
                part_fs, part_path = self._locate(part)
                with closing(part_fs.open(part_path)) as stream:
                    stream.transferTo(output)
            output.write(bytearray(tail.encode()))

    def require_separate(self, *paths: str) -> None:
        """Raise if any paths are equal or nested, since writing one would overwrite the other."""
        for left, right in combinations(
            [f"{self.qualified(path)}/" for path in paths], 2
        ):
            if left.startswith(right) or right.startswith(left):
                raise ValueError(
                    f"Paths must not coincide or nest: {left[:-1]} and {right[:-1]}"
                )

    def remove_at_exit(self, temp_dir: str) -> None:
        """Mark a temporary directory created by this run for deletion on application exit."""
        fs, hadoop_path = self._locate(temp_dir)
        fs.deleteOnExit(hadoop_path)

    @contextmanager
    def drafts(self, *targets: str) -> Iterator[list[str]]:
        """Yield a staging path next to each target, and rename them into place on success.

        If the block fails, the staging paths are deleted and the targets are unchanged. An existing
        target is never deleted: it is backed up as ``<target>.previous-<id>``.
        """
        run_id = uuid.uuid4().hex[:12]
        targets = [self.qualified(target) for target in targets]
        staging_paths = [f"{target}.draft-{run_id}" for target in targets]
        try:
            yield staging_paths
            # The last target is backed up first and published last, so it acts as a commit marker.
            for target in filter(self.exists, reversed(targets)):
                self._rename(target, f"{target}.previous-{run_id}")
            for staging_path, target in zip(staging_paths, targets, strict=True):
                self._rename(staging_path, target)
        finally:
            for staging_path in staging_paths:
                fs, hadoop_path = self._locate(staging_path)
                fs.delete(hadoop_path, True)

    def _rename(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")
