"""Read and write small metadata files on the file system Spark is configured to use."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def has_unicode_file_names(spark: SparkSession) -> bool:
    """Return whether the JVM uses UTF-8 file names. This requires a UTF-8 locale, which many containers lack."""
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"


class Folder:
    """An append-only directory on a Hadoop-compatible file system. Files are never modified or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def pattern(self, name: str) -> str:
        """Return the path of ``name`` with glob characters escaped so Spark's readers treat it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def names_in(self, name: str = "") -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. Raise ``FileExistsError`` if another writer created it first."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"another run already wrote {self.path}/{name}")

    def last_number(self, template: str) -> int:
        """Return the highest n for which ``template.format(n)`` exists, assuming consecutive numbering from 1.

        Binary search keeps this cheap even for a stream that has committed every minute for years.
        """
        low, high = 0, 1
        while self.has(template.format(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(template.format(mid)) else (low, mid)
        return low
