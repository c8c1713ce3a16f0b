"""Shared scratch storage and write-once output for jobs that must tolerate crashes and executor loss.

This module never deletes or overwrites files. Cleanup of old directories is left to the storage
system's retention policy.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.file_formats import PARQUET, FileFormat
from feedwright.session import default_settings, is_local

# Spark's default Parquet timestamp encoding has no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_ABSURD_BYTES = 1 << 64


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, visible to all executors, that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="feedwright-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage.

    The columns are aliased first. Otherwise they keep their expression IDs, which can make column
    references ambiguous when the result is joined back to its input. A DataFrame that is already
    checkpointed is returned unchanged.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In iterative self-joins
    the number of digits would double until planning stalls, so an implausibly large estimate is dropped.
    """
    get_shared_dir(df.sparkSession)
    if (
        df._jdf.logicalPlan().nodeName() == "LogicalRDD"
        and df._jdf.logicalPlan().rdd().isCheckpointed()
    ):
        return df
    checkpointed_df = df.toDF(*df.columns).checkpoint()
    plan = checkpointed_df._jdf.logicalPlan()
    spark = df.sparkSession
    if plan.stats().sizeInBytes() < _ABSURD_BYTES:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_columns).limit(0)


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and Hadoop ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that code outside the JVM resolves the same location."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def has_files(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = get_file_system(spark, folder)
    return fs.exists(hadoop_path) and fs.listFiles(hadoop_path, True).hasNext()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a Hadoop glob pattern."""
    fs, hadoop_path = get_file_system(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered dataset versions, each committed atomically and only once.

    A version is written to ``<path>/version=<number>/attempt=<id>/`` and is committed once Spark
    writes its ``_SUCCESS`` marker. Partial output from an interrupted attempt is never read, and
    rewriting a committed version is a no-op. This makes micro-batch replays and job retries
    idempotent without relying on atomic renames. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()

    def finished(self, versions: Iterable[int] | None = None) -> dict[int, str]:
        """Map each committed version to its directory. Pass ``versions`` to avoid listing the full history.

        Hadoop resolves glob alternatives that contain a slash individually; otherwise it lists the whole directory.
        """
        patterns = [
            f"version={version}/attempt=*/_SUCCESS"
            for version in (["*"] if versions is None else versions)
        ]
        markers = (
            glob_paths(self.spark, self.path, "{" + ",".join(patterns) + "}")
            if patterns
            else []
        )
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {
            int(folder.split("/")[-2].removeprefix("version=")): folder
            for folder in folders
        }

    def next_version(self) -> int:
        return max(self.finished(), default=-1) + 1

    def write(self, rows: DataFrame, version: int = 0) -> bool:
        """Write ``rows`` as ``version`` and return True, or return False if that version is already committed."""
        if self.finished([version]):
            return False
        writer = self.file_format.encode(rows.select(*self._fields.names)).write.format(
            self.file_format.name
        )
        writer = writer.options(**self.file_format.options).option(
            _SUCCESS_MARKER_OPTION, "true"
        )
        with default_settings(rows.sparkSession, PARQUET_SETTINGS):
            writer.partitionBy(*self.partition_by).save(
                f"{self.path}/version={version}/attempt={uuid.uuid4().hex}"
            )
        return True

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read all committed versions, optionally restricted to ``versions``."""
        return self.read_folders(self.finished(versions).values()).drop("version")

    def read_before(self, version: int) -> DataFrame:
        """Read all committed versions earlier than ``version``."""
        earlier_folders = (
            folder for number, folder in self.finished().items() if number < version
        )
        return self.read_folders(earlier_folders).drop("version")

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given version directories or their partition subdirectories, including the ``version`` column."""
        paths = [escape_glob(folder) for folder in folders]
        schema = f"{self.schema}, version BIGINT, attempt STRING"
        if paths:
            df = self.file_format.read(self.spark, paths, schema, basePath=self.path)
        else:
            df = create_empty_table(self.spark, schema)
        return df.select(*self._fields.names, "version")

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)


class UpsertTable:
    """A keyed merge-on-read table that stores upserts as versioned change sets.

    An upsert writes only the changed rows. A merged snapshot is written every ``snapshot_every``
    versions, which bounds the number of change sets a reader must merge. For each key, the row with
    the highest ``newest_by`` values is kept, with ties broken by the latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        snapshot_every: int = 32,
    ) -> None:
        self.path = path
        self._changes = VersionedFolder(spark, f"{path}/changes", schema)
        self._snapshots = VersionedFolder(spark, f"{path}/snapshots", schema)
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._snapshot_every = snapshot_every

    def next_version(self) -> int:
        return self._changes.next_version()

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Upsert ``rows``, which must be unique by key, as ``version``. Return False if it was already applied."""
        applied = self._changes.write(rows, version)
        if (version + 1) % self._snapshot_every == 0:
            self._snapshots.write(self.read(before=version + 1), version)
        return applied

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before version ``before`` was applied."""
        end_version = self._changes.next_version() if before is None else before
        expected_snapshot = end_version - end_version % self._snapshot_every - 1
        snapshots = (
            expected_snapshot >= 0 and self._snapshots.finished([expected_snapshot])
        ) or self._snapshots.finished()
        base_version = max(
            (version for version in snapshots if version < end_version), default=-1
        )
        changes = self._changes.finished(range(base_version + 1, end_version))
        df = self._changes.read_folders(changes.values())
        if base_version in snapshots:
            df = df.unionByName(self._snapshots.read_folders([snapshots[base_version]]))
        columns = df.drop("version").columns
        if len(changes) + (base_version in snapshots) <= 1:
            return df.select(*columns)
        values = F.struct(*(name for name in columns if name not in self._keys))
        latest_values = F.max_by(values, F.struct(*self._newest_by, "version")).alias(
            "_values"
        )
        return (
            df.groupBy(*self._keys)
            .agg(latest_values)
            .select(*self._keys, "_values.*")
            .select(*columns)
        )


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``path``, and return that version's data.

    Each version fully supersedes the previous one, so a repeated or interrupted run adds no duplicates.
    """
    table = VersionedFolder(
        rows.sparkSession,
        path,
        rows.schema.toNullable().toDDL(),
        file_format,
        partition_by,
    )
    table.write(rows, version := table.next_version())
    return table.read([version])


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` on the first run only, and return the stored data. Used to pin job settings."""
    table = VersionedFolder(rows.sparkSession, path, rows.schema.toNullable().toDDL())
    table.write(rows)
    return table.read()
