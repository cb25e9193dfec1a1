"""Versioned Parquet tables in a shared folder.

Plain Parquet has no MERGE and a table cannot be overwritten while it is being
read. So every write goes to a folder of its own, named by a random token, and
counts only once it is committed. Writers never share a folder, readers never
see a half written table, and a failed job leaves the previous state in force.

- Replaced tables: each replacement is a folder ``v000001-<token>``, committed
  by Spark's ``_SUCCESS`` marker. The greatest name is current.
- Keyed tables, which take upserts, are split into key-hash buckets. A merge
  reads and rewrites only the buckets that its batch touches, so the cost of a
  load follows the batch, not the table. Commit ``n`` is the file
  ``_commits/n``, which lists the folder and size of every bucket. Only one
  writer can create it; another that began from the same state merges again.
- Append-only tables: each append is a folder ``append=<token>``.

All listing goes through the Hadoop FileSystem API, so the same code works on
local disk and on cluster storage.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelstack.session import cut_lineage

_COMMITS = "_commits"
BUCKETS_CONF = "spark.panelstack.tableBuckets"
# A table that outgrows its buckets is rewritten into more, each of about this size.
TARGET_BUCKET_BYTES = 256 * 1024 * 1024


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Bucket of a row: a 64-bit hash of its key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class Snapshot(NamedTuple):
    """One committed state of a keyed table: folder and bytes of every bucket that has rows."""

    number: int
    buckets: int
    folders: dict[int, str]
    sizes: dict[int, int]


class Warehouse:
    """A folder of named tables; ``root`` must be reachable by every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _list_names(self, path: str) -> list[str]:
        fs, hpath = self._fs_path(path)
        if not fs.exists(hpath):
            return []
        return [st.getPath().getName() for st in fs.listStatus(hpath)]

    def _read_text(self, path: str) -> str:
        fs, hpath = self._fs_path(path)
        stream = fs.open(hpath)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _create_once(self, path: str, text: str) -> bool:
        """Create a file with its whole text at once; False if it already exists."""
        draft = f"{path}.{uuid.uuid4().hex}"
        fs, hdraft = self._fs_path(draft)
        out = fs.create(hdraft, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        _, hpath = self._fs_path(path)
        if fs.getUri().getScheme() != "file":
            return bool(fs.rename(hdraft, hpath))
        # A local rename would replace the file of another writer; a link can't.
        jvm = self.spark.sparkContext._jvm
        link, existing = (jvm.java.io.File(fs.makeQualified(own).toUri().getPath()).toPath() for own in (hpath, hdraft))
        if jvm.java.nio.file.Files.exists(link, self.spark.sparkContext._gateway.new_array(jvm.java.nio.file.LinkOption, 0)):
            return False
        try:
            jvm.java.nio.file.Files.createLink(link, existing)
        except Exception as error:
            if "FileAlreadyExistsException" in str(error):
                return False
            raise
        return True

    # -- table API ------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self, prefix: str) -> list[str]:
        """Names of the tables that begin with ``prefix``, sorted."""
        return sorted(name for name in self._list_names(self.root) if name.startswith(prefix))

    def _versions(self, name: str) -> list[str]:
        """Committed replacement folders of a table, oldest first."""
        fs, hpath = self._fs_path(f"{self.path(name)}/v*/_SUCCESS")
        return sorted(status.getPath().getParent().getName() for status in fs.globStatus(hpath) or [])

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The current version of a table, or None when it was never written."""
        snapshot = self._snapshot(name)
        if snapshot is not None:
            return self._read_buckets(snapshot.folders, schema)
        versions = self._versions(name)
        if not versions:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path(name)}/{versions[-1]}")

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        found = self.read(name, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the new version.

        The old version stays on disk untouched, so the input may itself be
        read from the table being replaced.
        """
        versions = self._versions(name)
        number = int(versions[-1][1:].split("-")[0]) + 1 if versions else 1
        target = f"{self.path(name)}/v{number:06d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows to an append-only table; any number of jobs may do so at once."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path(name)}/append={uuid.uuid4().hex}")

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        if not self._list_names(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    # -- keyed, bucketed tables ---------------------------------------------------------
    def _snapshot(self, name: str) -> Snapshot | None:
        """The last committed state of a keyed table; None when it has none."""
        numbers = [int(entry) for entry in self._list_names(f"{self.path(name)}/{_COMMITS}") if entry.isdigit()]
        if not numbers:
            return None
        state = json.loads(self._read_text(f"{self.path(name)}/{_COMMITS}/{max(numbers)}"))
        folders, sizes = ({int(bucket): value for bucket, value in state[part].items()} for part in ("folders", "sizes"))
        return Snapshot(max(numbers), state["buckets"], folders, sizes)

    def _commit(self, name: str, state: Snapshot) -> bool:
        """Make ``state`` the current one, unless another writer has committed its number."""
        text = json.dumps({"buckets": state.buckets, "folders": state.folders, "sizes": state.sizes})
        return self._create_once(f"{self.path(name)}/{_COMMITS}/{state.number}", text)

    def bucket_count(self, name: str) -> int:
        """Buckets of a keyed table; a new one begins with ``spark.panelstack.tableBuckets``, or one."""
        snapshot = self._snapshot(name)
        return snapshot.buckets if snapshot else int(self.spark.conf.get(BUCKETS_CONF, None) or 1)

    def _read_buckets(self, folders: dict[int, str], schema: StructType | None) -> DataFrame | None:
        if not folders:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[folder for _, folder in sorted(folders.items())])

    def _write_buckets(self, name: str, rows: DataFrame, keys: Sequence[str], buckets: int) -> tuple[dict[int, str], dict[int, int]]:
        """Write rows into a new folder; folder and bytes of each bucket that got rows."""
        target = f"{self.path(name)}/data-{uuid.uuid4().hex}"
        tagged = rows.withColumn("bucket", key_bucket(keys, buckets))
        if buckets > 1:
            # Gather each bucket into few files. Spark shares a large one out among several tasks.
            tagged = tagged.hint("rebalance", F.col("bucket"))
        tagged.write.partitionBy("bucket").parquet(target)
        fs, pattern = self._fs_path(f"{target}/bucket=*")
        folders, sizes = {}, {}
        for status in fs.globStatus(pattern) or []:
            bucket = int(status.getPath().getName().split("=")[1])
            folders[bucket] = f"{target}/bucket={bucket}"
            sizes[bucket] = fs.getContentSummary(status.getPath()).getLength()
        return folders, sizes

    def merge_keyed(
        self,
        name: str,
        batch: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        schema: StructType,
    ) -> DataFrame:
        """Merge ``batch`` into keyed table ``name``, rewriting only the buckets it touches.

        ``batch`` holds at most one row per key. ``merge(current_rows_of_touched_buckets,
        batch)`` returns the new rows of those buckets; the first write of a
        table is the batch itself. When another writer commits in the meantime,
        the batch is merged again into what that writer left. The set of
        touched buckets is at most the bucket count, so collecting it is bounded.
        """
        batch = batch.select(*schema.fieldNames())
        stored = False
        while True:
            before = self._snapshot(name)
            if before is None:
                buckets = self.bucket_count(name)
                state = Snapshot(1, buckets, *self._write_buckets(name, batch, keys, buckets))
            else:
                touched = set(before.folders)
                if before.buckets > 1:
                    if not stored:
                        # Read for its bucket numbers and again for the merge.
                        batch, stored = cut_lineage(batch), True
                    touched = {r[0] for r in batch.select(key_bucket(keys, before.buckets).alias("b")).distinct().collect()}
                    if not touched:
                        return self._read_buckets(before.folders, schema)
                current = self._read_buckets({b: f for b, f in before.folders.items() if b in touched}, schema)
                rows = merge(current, batch).select(*schema.fieldNames())
                folders, sizes = self._write_buckets(name, rows, keys, before.buckets)
                kept = [bucket for bucket in before.folders if bucket not in touched]
                state = Snapshot(
                    before.number + 1, before.buckets, {b: before.folders[b] for b in kept} | folders, {b: before.sizes[b] for b in kept} | sizes
                )
            if self._commit(name, state):
                break
        return self._read_buckets(self._split_if_grown(name, state, keys, schema).folders, schema)

    def replace_keyed(self, name: str, rows: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
        """Replace every bucket of keyed table ``name`` with ``rows`` (a full rewrite)."""
        buckets = self.bucket_count(name)
        folders, sizes = self._write_buckets(name, rows.select(*schema.fieldNames()), keys, buckets)
        while True:
            before = self._snapshot(name)
            state = Snapshot(before.number + 1 if before else 1, buckets, folders, sizes)
            if self._commit(name, state):
                return self._read_buckets(self._split_if_grown(name, state, keys, schema).folders, schema)

    def _split_if_grown(self, name: str, state: Snapshot, keys: Sequence[str], schema: StructType) -> Snapshot:
        """Rewrite a table into more buckets once they hold twice ``TARGET_BUCKET_BYTES`` on average.

        When another writer commits in the meantime, that is left to the next merge.
        """
        size = sum(state.sizes.values())
        if size <= 2 * TARGET_BUCKET_BYTES * state.buckets:
            return state
        more = 1 << math.ceil(math.log2(size / TARGET_BUCKET_BYTES))
        rows = self._read_buckets(state.folders, schema)
        split = Snapshot(state.number + 1, more, *self._write_buckets(name, rows, keys, more))
        return split if self._commit(name, split) else state
