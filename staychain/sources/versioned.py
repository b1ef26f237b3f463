"""Versioned outputs: replace a stored result so readers see the old or the new one, never a mix.

A versioned location is a folder of numbered versions (``v000001``, ...). A
version's parts are written into a fresh attempt folder inside it, and the
version becomes visible only when its ``_COMMITTED`` marker, naming the
attempt, is written after every part. Readers take the highest committed
version. Nothing is ever deleted or overwritten: a crashed attempt leaves an
unreferenced folder that readers ignore, a retried write uses a new attempt,
and writing a version that is already committed (a replayed streaming batch)
is skipped.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6,})$")
MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file through the cluster's file system (never replacing one)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class VersionedTable:
    """A stored result made of committed versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(m.group(1)) for m in map(_VERSION.match, list_names(self.spark, self.path)) if m)

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return [v for v in self._numbers() if exists(self.spark, f"{self.folder(v)}/{MARKER}")]

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _marker(self, version: int) -> dict:
        return json.loads(read_text(self.spark, f"{self.folder(version)}/{MARKER}") or "{}")

    def part_path(self, part: str, version: int | None = None) -> str | None:
        """Folder of a part of the given (default: latest committed) version."""
        v = self.current() if version is None else version
        if v is None:
            return None
        return f"{self.folder(v)}/{self._marker(v)['attempt']}/{part}"

    def read(self, part: str = "data", version: int | None = None) -> DataFrame | None:
        """A Parquet part of the given (default: latest committed) version, or None when there is none."""
        path = self.part_path(part, version)
        return None if path is None else self.spark.read.parquet(path)

    def metadata(self, version: int | None = None) -> dict:
        v = self.current() if version is None else version
        return {} if v is None else self._marker(v).get("metadata", {})

    def begin(self, version: int | None = None) -> "Attempt | None":
        """Start writing a version (default: the next unused number); None if it is already committed."""
        numbers = self._numbers()
        v = version if version is not None else (numbers[-1] if numbers else 0) + 1
        if exists(self.spark, f"{self.folder(v)}/{MARKER}"):
            return None
        return Attempt(self, v)

    def commit(
        self,
        parts: dict[str, DataFrame],
        metadata: dict | None = None,
        version: int | None = None,
        fmt: str = "parquet",
        options: dict | None = None,
        partition_by: dict[str, list[str]] | None = None,
    ) -> int:
        """Write every part into a new attempt of a version and mark it committed; returns the version.

        Without ``version`` the next unused number is taken. A version that is
        already committed is left as it is.
        """
        attempt = self.begin(version)
        if attempt is None:
            return version
        for name, df in parts.items():
            attempt.write(name, df, fmt, options, (partition_by or {}).get(name))
        return attempt.commit(metadata)


class Attempt:
    """One attempt at writing a version: parts go into its own folder until it is committed."""

    def __init__(self, table: VersionedTable, version: int):
        self.table = table
        self.version = version
        self.name = f"attempt-{uuid.uuid4().hex[:12]}"
        self.folder = f"{table.folder(version)}/{self.name}"

    def path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def write(self, part: str, df: DataFrame, fmt: str = "parquet", options: dict | None = None,
              partition_by: list[str] | None = None) -> str:
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(part))
        return self.path(part)

    def commit(self, metadata: dict | None = None) -> int:
        marker = json.dumps({"attempt": self.name, "metadata": metadata or {}})
        write_text(self.table.spark, f"{self.table.folder(self.version)}/{MARKER}", marker)
        return self.version
