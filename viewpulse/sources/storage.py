"""Small-file bookkeeping on any Hadoop-compatible file system (local, HDFS, object stores).

Commit markers are tiny JSON files written by the Spark driver through the
Hadoop ``FileSystem`` API: the text is written under a temporary name and
renamed into place, so a marker is either absent or complete.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class OwnedByAnotherQuery(RuntimeError):
    """Stored state was written by a stream with another checkpoint."""

    def __init__(self, root: str):
        super().__init__(
            f"{root} was written by a stream with another checkpoint, whose micro-batches have numbers of their own. "
            "Start from that checkpoint, or pass takeover=True to go on with this one."
        )


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the streaming query of a checkpoint; it outlives restarts."""
    return Folder(spark, checkpoint).read_json("metadata")["id"].replace("-", "")


class Folder:
    """A folder addressed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def _p(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return bool(self._fs.exists(self._p(name) if name else self._root))

    def names(self, name: str = "") -> list[str]:
        """Names of visible entries (not starting with ``_`` or ``.``)."""
        path = self._p(name) if name else self._root
        if not self._fs.exists(path):
            return []
        return [n for s in self._fs.listStatus(path) if (n := s.getPath().getName())[0] not in "_."]

    def size(self, name: str) -> int:
        """Bytes of all files below ``name``."""
        return int(self._fs.getContentSummary(self._p(name)).getLength())

    def write_json(self, name: str, value: dict) -> bool:
        """Write ``value`` as ``name``, whole or not at all; false if that exists already."""
        target = self._p(name)
        if self._fs.exists(target):
            return False
        self._fs.mkdirs(target.getParent())
        tmp = self._p(f"_tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(value, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        return bool(self._fs.rename(tmp, target))

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._p(name))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


class CommitLog:
    """Numbered records, of which only the newest counts.

    A record lies in nested folders named by the digits of its number, two at a
    time.  So finding the newest lists at most a hundred names on each level,
    however many records have gathered, and folders of old records can expire.
    """

    _DIGITS = 10

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._newest = -1

    def _name(self, number: int) -> str:
        digits = f"{number:0{self._DIGITS}d}"
        return "/".join(digits[i:i + 2] for i in range(0, self._DIGITS, 2)) + ".json"

    def _last_below(self, path: str, levels: int) -> int:
        for name in sorted(self._folder.names(path), reverse=True):
            found = f"{path}/{name}" if path else name
            number = int(found.removesuffix(".json").replace("/", "")) if levels == 1 else self._last_below(found, levels - 1)
            if number >= 0:
                return number
        return -1

    def newest(self) -> int:
        """The greatest number, or -1 before the first record."""
        if self._newest < 0:
            self._newest = self._last_below("", self._DIGITS // 2)
        while self._newest >= 0 and self._folder.exists(self._name(self._newest + 1)):
            self._newest += 1
        return self._newest

    def read(self, number: int) -> dict:
        return self._folder.read_json(self._name(number))

    def add(self, number: int, record: dict) -> bool:
        """Add a record; false if another writer has taken the number."""
        return self._folder.write_json(self._name(number), record)
