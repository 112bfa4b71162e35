"""Parquet tables with atomic commits.

Plain Parquet folders cannot be updated safely: a failed overwrite loses the data, and a failed
append leaves a partially written quarter. So every write goes to a new ``load=N`` folder and
becomes visible only once a manifest listing the table's current folders is published::

    table/_manifests/00000002.json
    table/load=1/ano=2024/trimestre=4/part-...
    table/load=2/ano=2025/trimestre=1/part-...

Concurrent writers are not supported. This module never deletes data; see ``superseded_folders``.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.partitioning import repartition_for_write, write_parquet
from quarterbook.sources.filesystem import HadoopFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """One table version: its schema, partitioning, data folders and last committed micro-batch.

    ``tiers`` maps each merged load to its compaction tier: how many times its rows were merged.
    """

    version: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    folders: list[str] = field(default_factory=list)
    batch_id: int = -1
    tiers: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A table at ``path``, optionally partitioned by integer columns such as the period.

    Writes resolve columns against the schema by name. Missing columns are filled with nulls,
    except for the surrogate key ``id``, which gets values that no existing row uses.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = tuple(partition_by)
        self._folder = HadoopFolder(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table with the schema and partitioning of its latest manifest."""
        manifest = _read_latest_manifest(HadoopFolder(spark, path))
        if manifest.version == 0:
            raise FileNotFoundError(f"No table has been published at {path}")
        return cls(
            spark, path, StructType.fromJson(manifest.schema), manifest.partition_by
        )

    @staticmethod
    def is_published(spark: SparkSession, path: str) -> bool:
        """Return whether the table at ``path`` has at least one committed write."""
        return _read_latest_manifest(HadoopFolder(spark, path)).version > 0

    def manifest(self) -> Manifest:
        """Return the latest manifest. A table that was never written is version 0 and empty."""
        return _read_latest_manifest(self._folder)

    def includes(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed.

        Spark only ever replays the last batch. An earlier ID means that the stream lost its
        checkpoint. That raises an error, since neither skipping nor writing the batch is safe.
        """
        last_batch_id = self.manifest().batch_id
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._folder.path} is at batch {last_batch_id}, its stream at {batch_id}"
            )
        return batch_id == last_batch_id

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result."""
        return self._read(self.manifest().folders)

    def partitions(self) -> DataFrame:
        """Return one row per table partition, using only the manifest."""
        partition_paths = sorted(
            {_get_partition_path(folder) for folder in self.manifest().folders}
        )
        partition_values = F.str_to_map(F.col("name"), F.lit("/"), F.lit("="))
        paths_df = self.spark.tvf.explode(
            F.lit(partition_paths).cast("array<string>")
        ).toDF("name")
        return paths_df.select(
            [
                partition_values[key].try_cast(self.schema[key].dataType).alias(key)
                for key in self.partition_by
            ]
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without rewriting existing data."""
        self._commit(df, lambda existing, written: existing, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from this same table."""
        self._commit(df, lambda existing, written: [], batch_id)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""

        def get_unaffected_folders(
            existing: list[str], written: list[str]
        ) -> list[str]:
            overwritten = {_get_partition_path(folder) for folder in written}
            return [
                folder
                for folder in existing
                if _get_partition_path(folder) not in overwritten
            ]

        self._commit(df, get_unaffected_folders, None)

    def compact(self) -> None:
        """Rewrite the table as a single load, typically after many small appends."""
        self.replace(self.read())

    def merge_latest_loads(self, fan_in: int = 16) -> None:
        """Run tiered compaction on the most recent loads.

        While the last ``fan_in`` loads share a tier, they are merged into one load of the next
        tier. After n appends, both the number of loads and the rewrites per row are O(log n).
        """
        while True:
            base_manifest = self.manifest()
            loads = list(dict.fromkeys(map(_get_load_id, base_manifest.folders)))[
                -fan_in:
            ]
            tiers = {base_manifest.tiers.get(load, 0) for load in loads}
            if len(loads) < fan_in or len(tiers) > 1:
                return
            num_retained = sum(
                _get_load_id(folder) not in loads for folder in base_manifest.folders
            )
            df = self._read(base_manifest.folders[num_retained:])
            self._commit(
                df,
                lambda existing, written: existing[:num_retained],
                None,
                tiers.pop() + 1,
            )

    def superseded_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, which a retention job may delete."""
        referenced = set(self.manifest().folders)
        unreferenced = [
            folder
            for folder in self._data_folders("load=*")
            if folder not in referenced
        ]
        return [f"{self._folder.path}/{folder}" for folder in unreferenced]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).select().to(self.schema)
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _commit(
        self,
        df: DataFrame,
        get_retained_folders: Callable[[list[str], list[str]], list[str]],
        batch_id: int | None,
        tier: int = 0,
    ) -> None:
        base_manifest = self.manifest()
        written = self._write_load(df, base_manifest.version + 1)
        folders = get_retained_folders(base_manifest.folders, written) + written
        tiers = base_manifest.tiers | dict.fromkeys(map(_get_load_id, written), tier)
        manifest = Manifest(
            version=base_manifest.version + 1,
            schema=self.schema.jsonValue(),
            partition_by=self.partition_by,
            folders=folders,
            batch_id=base_manifest.batch_id if batch_id is None else batch_id,
            tiers={
                load: tiers[load]
                for load in map(_get_load_id, folders)
                if tiers.get(load)
            },
        )
        self._folder.publish_json(
            f"_manifests/{manifest.version:08d}.json", asdict(manifest)
        )
        log.info("Published version %d of %s", manifest.version, self._folder.path)

    def _write_load(self, df: DataFrame, load_number: int) -> list[str]:
        while self._folder.holds(f"load={load_number}"):
            load_number += 1
        df = repartition_for_write(df, self.partition_by)
        if "id" in self.schema.names and "id" not in df.columns:
            df = df.withColumn("id", next_id_column(self.read()))
        df = df.to(self.schema)
        write_parquet(df, f"{self._folder.path}/load={load_number}", self.partition_by)
        return self._data_folders(f"load={load_number}")

    def _data_folders(self, load_pattern: str) -> list[str]:
        return self._folder.glob(
            "/".join([load_pattern, *(f"{key}=*" for key in self.partition_by)])
        )


def next_id_column(existing_df: DataFrame) -> Column:
    """Return a column of unique, non-consecutive IDs above every ``id`` in ``existing_df``.

    Use this after the last shuffle before a write. Each task then owns a range of IDs and writes
    it atomically, so a retried task cannot duplicate an ID that another task has written.
    """
    max_id = existing_df.agg(F.greatest(F.max("id"), F.lit(0))).scalar()
    return max_id + 1 + F.monotonically_increasing_id()


def _read_latest_manifest(folder: HadoopFolder) -> Manifest:
    manifest_paths = folder.glob("_manifests/*.json", last_only=True)
    return (
        Manifest(**folder.read_json(*manifest_paths)) if manifest_paths else Manifest()
    )


def _get_load_id(folder: str) -> str:
    return folder.partition("/")[0]


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
