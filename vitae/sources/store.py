"""Versioned Parquet tables: every write is a new, complete version.

Plain Parquet cannot be updated in place, and a table cannot be overwritten
while it is being read.  Each write therefore goes to a new numbered folder;
Spark's commit marker (``_SUCCESS``) makes it visible, and readers always take
the newest committed version.  Replacing a table is one step that readers
cannot observe half done.  Old versions are never removed by this library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "version-"


class VersionedTable:
    """A folder of numbered, immutable table versions with one writer."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self) -> list[tuple[int, str, bool]]:
        """(number, tag, committed) of every version folder, committed or not."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                number, _, tag = name[len(_PREFIX) :].partition("-")
                committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(number), tag, committed))
        return sorted(found)

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return [n for n, _, ok in self._folders() if ok]

    def version_tagged(self, tag: str) -> int | None:
        """The committed version written with ``tag``, if any."""
        for n, t, ok in self._folders():
            if ok and t == tag:
                return n
        return None

    def latest(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def path(self, version: int) -> str:
        for n, tag, _ in self._folders():
            if n == version and tag:
                return f"{self.root}/{_PREFIX}{version:012d}-{tag}"
        return f"{self.root}/{_PREFIX}{version:012d}"

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The given or newest committed version; an empty table if none exists."""
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def write(self, df: DataFrame, partition_by: list[str] | None = None, tag: str = "") -> int:
        """Writes ``df`` as the next version and returns its number.

        The number follows every existing folder, so an attempt that never
        committed is skipped rather than overwritten.
        """
        folders = self._folders()
        version = (folders[-1][0] if folders else 0) + 1
        name = f"{_PREFIX}{version:012d}" + (f"-{tag}" if tag else "")
        writer = df.select([f.name for f in self.schema.fields]).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}")
        return version

    def append(self, df: DataFrame) -> int:
        """Writes the current rows plus ``df`` as the next version."""
        return self.write(self.read().unionByName(df.select([f.name for f in self.schema.fields])))


class BatchTable:
    """An append-only table written in one folder per batch id.

    A batch's rows are a deterministic function of its inputs, so a retried
    batch whose folder is already committed is skipped, and an attempt that
    never committed is left in place while the retry writes a fresh folder
    beside it.  Readers take committed folders only; nothing is overwritten
    or deleted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _folders(self) -> list[tuple[str, bool]]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        return [
            (s.getPath().getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
            for s in fs.listStatus(root)
            if s.isDirectory() and s.getPath().getName().startswith("batch=")
        ]

    def _committed(self, batch_id: int | str) -> list[str]:
        name = f"batch={batch_id}"
        return [f for f, ok in self._folders() if ok and (f == name or f.startswith(name + "~"))]

    def holds(self, batch_id: int | str) -> bool:
        """Whether the batch has been written."""
        return bool(self._committed(batch_id))

    def read_batch(self, batch_id: int | str) -> DataFrame:
        """The rows of one written batch."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{self._committed(batch_id)[0]}")

    def write(self, df: DataFrame, batch_id: int | str) -> None:
        if self.holds(batch_id):
            return
        name = f"batch={batch_id}"
        folders = dict(self._folders())
        attempt = 0
        while (name if attempt == 0 else f"{name}~{attempt}") in folders:
            attempt += 1
        target = name if attempt == 0 else f"{name}~{attempt}"
        df.select([f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(f"{self.root}/{target}")

    @property
    def commits(self) -> str:
        """The folder with one small file for each announced batch; it names the batch's folder."""
        return f"{self.root}-commits"

    def prepare_commits(self) -> None:
        """Makes the folder of commits, so that a stream can start before the first batch."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.commits)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def announce(self, batch_id: int | str) -> None:
        """Tells streams that a batch is written, once however often it is called.

        The file gets its name when it is complete, so no stream reads half of it.
        """
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.commits}/{batch_id}.txt")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            return
        hidden = jvm.org.apache.hadoop.fs.Path(f"{self.commits}/_{uuid.uuid4().hex}")
        out = fs.create(hidden, False)
        try:
            out.write(bytearray(self._committed(batch_id)[0].encode("utf-8")))
        finally:
            out.close()
        fs.rename(hidden, path)

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """The rows of all written batches, or of those in the given folders."""
        paths = [f"{self.root}/{f}" for f, ok in sorted(self._folders()) if ok and (folders is None or f in folders)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class BucketedTable:
    """A versioned table split into hash buckets of a key column.

    A version folder holds only what that version wrote: whole buckets, or just the
    changed rows of a bucket.  Its manifest (``_manifest.json``, written last, which
    also commits the version) maps every bucket of the table to its folders: the one
    with the whole bucket, then those with later changes.  Readers merge them, the
    newest row of a key counting, and see one complete version.  Nothing is ever
    deleted.

    A bucket is written whole again when it has ``change_files`` folders of changes,
    or when the table's unmerged rows would pass ``change_rows``.  That bound also keeps
    the keys of all changes small enough to be sent to every task that reads.
    """

    MANIFEST = "_manifest.json"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        key: str,
        buckets: int = 64,
        change_files: int = 16,
        change_rows: int = 1_000_000,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.change_files = change_files
        self.change_rows = change_rows
        existing = self._manifest_of(self.latest()) if self.latest() is not None else None
        self.buckets = existing["buckets"] if existing else buckets

    # -- file system helpers ---------------------------------------------------

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self) -> list[tuple[int, str, str, bool]]:
        """(number, tag, name, committed) of every version folder."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                number, _, tag = name[len(_PREFIX) :].partition("-")
                committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), self.MANIFEST))
                found.append((int(number), tag, name, committed))
        return sorted(found)

    def _name(self, version: int) -> str:
        for n, _, name, _ in self._folders():
            if n == version:
                return name
        raise KeyError(f"no version {version} in {self.root}")

    def _manifest_of(self, version: int) -> dict:
        import json

        jvm, fs = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self._name(version)}/{self.MANIFEST}")
        stream = fs.open(path)
        try:
            data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(data)

    def _write_manifest(self, folder: str, manifest: dict) -> None:
        import json

        jvm, fs = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}/{self.MANIFEST}"), False)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()

    def _written_buckets(self, folder: str) -> list[int]:
        jvm, fs = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        if not fs.exists(path):
            return []
        prefix = "_bucket="
        return sorted(
            int(s.getPath().getName()[len(prefix) :])
            for s in fs.listStatus(path)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)
        )

    # -- versions ----------------------------------------------------------------

    def versions(self) -> list[int]:
        return [n for n, _, _, ok in self._folders() if ok]

    def latest(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def exists(self) -> bool:
        return self.latest() is not None

    def version_tagged(self, tag: str) -> int | None:
        for n, t, _, ok in self._folders():
            if ok and t == tag:
                return n
        return None

    def bucket_of(self, key):
        """The bucket of a key column: a stable hash modulo the bucket count."""
        from pyspark.sql import functions as F

        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def changed_buckets(self, base: int | None, version: int) -> list[int]:
        """The buckets that differ between two versions; all of ``version`` without a base."""
        old = self._manifest_of(base)["parts"] if base is not None else {}
        new = self._manifest_of(version)["parts"]
        return sorted(int(b) for b in {*old, *new} if old.get(b) != new.get(b))

    # -- reading -----------------------------------------------------------------

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """All rows of a version, or of some of its buckets; empty if none."""
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        parts = self._manifest_of(version)["parts"]
        wanted = parts if buckets is None else {str(b): parts[str(b)] for b in buckets if str(b) in parts}
        paths = {b: [f"{self.root}/{f}/_bucket={b}" for f in _folders_of(part)] for b, part in sorted(wanted.items())}
        whole = [p[0] for p in paths.values() if len(p) == 1]
        changed = [p for p in paths.values() if len(p) > 1]
        if not changed:
            return self._files(whole) if whole else self.spark.createDataFrame([], self.schema)
        merged = self._merged([p[0] for p in changed], [f for p in changed for f in p[1:]])
        return self._files(whole).unionByName(merged) if whole else merged

    def _files(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merged(self, whole: list[str], changes: list[str]) -> DataFrame:
        """The newest row of each key; a version holds a key once."""
        from pyspark.sql import functions as F

        version = F.regexp_extract("_metadata.file_path", f"/{_PREFIX}(\\d+)[^/]*/[^/]+/[^/]+$", 1).cast("bigint")
        newest = self._files(changes).select(self.key, version.alias("_version"))
        newest = newest.groupBy(self.key).agg(F.max("_version").alias("_newest"))
        rows = self._files(whole + changes).select("*", version.alias("_version"))
        joined = rows.join(F.broadcast(newest), self.key, "left")
        current = joined.filter(F.col("_newest").isNull() | (F.col("_version") == F.col("_newest")))
        return current.select([f.name for f in self.schema.fields])

    # -- writing -----------------------------------------------------------------

    def write(self, df: DataFrame, tag: str = "", buckets: list[int] | None = None, base: int | None = None) -> int:
        """Writes a new version and returns its number.

        With ``buckets``, ``df`` holds the complete new content of those
        buckets and every other bucket is carried from version ``base`` (the
        newest by default); without, ``df`` is the whole table.
        """
        manifest = {"parts": {}, "changes": {}} if buckets is None else self._carried(base)
        for b in buckets or []:
            manifest["parts"].pop(str(b), None)
            manifest["changes"].pop(str(b), None)
        version, folder = self._write_rows(df, tag)
        for b in self._written_buckets(folder):
            manifest["parts"][str(b)] = [folder]
        self._commit(folder, manifest)
        return version

    def write_changes(self, rows: DataFrame, counts: dict[int, int], tag: str = "", base: int | None = None) -> int:
        """Writes a new version in which ``rows`` replace those of the same keys.

        ``rows`` holds a key once, and ``counts`` at least as many rows for each bucket as
        ``rows`` has there.  Every other row is carried from version ``base``.
        """
        manifest = self._carried(base)
        parts, changes = manifest["parts"], manifest["changes"]
        crowded = sum(changes.values()) + sum(counts.values()) > self.change_rows
        full = [b for b in counts if crowded or len(_folders_of(parts.get(str(b), []))) > self.change_files]
        if full:
            others = self.read(self.latest() if base is None else base, buckets=full)
            rows = rows.unionByName(others.join(rows.select(self.key), self.key, "left_anti"))
        version, folder = self._write_rows(rows, tag)
        for b in self._written_buckets(folder):
            before = [] if b in full else _folders_of(parts.get(str(b), []))
            parts[str(b)] = [*before, folder]
            changes[str(b)] = changes.get(str(b), 0) + counts[b] if before else 0
        self._commit(folder, manifest)
        return version

    def _carried(self, base: int | None) -> dict:
        """Folders and unmerged rows of each bucket in version ``base``, the newest by default."""
        base = self.latest() if base is None else base
        manifest = self._manifest_of(base) if base is not None else {}
        return {"parts": manifest.get("parts", {}), "changes": manifest.get("changes", {})}

    def _write_rows(self, df: DataFrame, tag: str) -> tuple[int, str]:
        from pyspark.sql import functions as F

        folders = self._folders()
        version = (folders[-1][0] if folders else 0) + 1
        folder = f"{_PREFIX}{version:012d}" + (f"-{tag}" if tag else "")
        rows = df.select([f.name for f in self.schema.fields]).withColumn("_bucket", self.bucket_of(F.col(self.key)))
        rows.hint("rebalance", "_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(
            f"{self.root}/{folder}"
        )
        return version, folder

    def _commit(self, folder: str, manifest: dict) -> None:
        self._write_manifest(folder, {"buckets": self.buckets, "key": self.key, **manifest})


def _folders_of(part: str | list[str]) -> list[str]:
    """The folders of a bucket; older manifests name a single one."""
    return [part] if isinstance(part, str) else part
