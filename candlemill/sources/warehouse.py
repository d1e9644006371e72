"""File-based storage for tables, reports and models, with atomic commits.

Crashes and concurrent reads never expose a partial write. Every write goes to a new version folder,
``<root>/<layer>/<name>/000003-replace-1f0c9a2e``, and is committed by a new entry in the table's journal that lists
the folders now making up the table. Nothing is overwritten or deleted, so a job may replace the table it is reading;
``superseded`` lists the folders that a retention policy may delete. Each table supports only one writer at a time.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property, partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from candlemill.functions.formulas import ColumnOrName, Formulas, to_aliased_columns
from candlemill.session import (
    run_concurrently,
    rebind_to_session,
    get_shuffle_partitions,
    clone_session,
)
from candlemill.sources.buckets import Buckets
from candlemill.sources.files import FileSystemClient, Journal
from candlemill.sources.scratch import shared_folder

log = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"
JOURNAL_FOLDER = "_journal"

# Preserve microseconds; Spark's default formats only write milliseconds.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", **_TIME_FORMATS},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIME_FORMATS,
    },
}

# Even the fastest compression level halves the size of a numeric table.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Empty strings are written as "" and nulls as empty fields. Spark reads both as null unless nullValue is set to a
# sentinel that never occurs in the data.
READ_OPTIONS = WRITE_OPTIONS | {
    "csv": {**WRITE_OPTIONS["csv"], "nullValue": "\0", "multiLine": "true"}
}


@dataclass(frozen=True)
class RunInfo:
    """The run ID and UTC start time shared by all outputs of a job."""

    run_id: str = field(default_factory=lambda: str(uuid4()))
    started_at: str = field(
        default_factory=lambda: datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
    )

    @property
    def timestamp(self) -> Column:
        """The start time as a literal column."""
        return lit(self.started_at).cast("timestamp_ntz")

    def stamp(self, rows: DataFrame, model_name: str) -> DataFrame:
        """Add run ID and creation time columns, plus ``model_name`` unless that column already exists."""
        name_column = (
            {} if "model_name" in rows.columns else {"model_name": lit(model_name)}
        )
        return rows.withColumns(
            {
                "model_run_id": lit(self.run_id),
                **name_column,
                "created_at": self.timestamp,
            }
        )


class Warehouse:
    """Stores tables as ``<layer>/<name>`` under ``root``, which defaults to a new folder in shared scratch space."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, run: RunInfo | None = None
    ):
        self.spark = spark
        self.run = run or RunInfo()
        self._given_root = root and str(root).rstrip("/")
        self._default_name = f"warehouse-{uuid4().hex}"
        self._files = FileSystemClient(spark)
        self._journals: dict[str, Journal] = {}

    @cached_property
    def root(self) -> str:
        """The warehouse root folder. Scratch space is not requested until the first write."""
        return self._given_root or f"{shared_folder(self.spark)}/{self._default_name}"

    def replace(
        self,
        table: str,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        note: Mapping[str, Any] | None = None,
        buckets: Buckets | None = None,
        measures: Formulas | None = None,
        gzip: bool = False,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them, read back from storage.

        ``measures`` are aggregate metrics observed during the write and stored in the table's ``last_note``.
        """
        layout = {
            "format": file_format,
            "partition_by": list(partition_by),
            "buckets": buckets,
            "gzip": gzip,
        }
        return self._write(
            table, [], rows, order_by, {**(note or {}), **layout}, measures
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName] = (),
        file_format: str = "parquet",
        note: Mapping[str, Any] | None = None,
        keep_versions: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``rows`` with ``note`` as commit metadata, and return only the new rows, read back from storage.

        New columns are added to the schema and are null in existing rows; column types cannot change. If
        ``keep_versions`` is set, only that many of the table's oldest ``versions`` are kept and the rest are replaced.
        """
        layout = {"format": file_format, "partition_by": list(partition_by)}
        return self._write(
            table,
            self.versions(table)[:keep_versions],
            rows,
            order_by,
            {**(note or {}), **layout},
        )

    def publish(
        self,
        table: str,
        rows: DataFrame,
        model_name: str,
        order_by: Sequence[ColumnOrName] = (),
    ) -> DataFrame:
        """Replace a mart with ``rows`` plus run metadata columns, and read back only the original columns."""
        return self.replace(table, self.run.stamp(rows, model_name), order_by).select(
            *rows.columns
        )

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Replace several independent tables concurrently."""
        writes = [
            partial(self.replace, table, df, file_format=file_format)
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def publish_all(self, marts: Mapping[str, DataFrame], model_name: str) -> None:
        """Publish several independent marts concurrently."""
        self.replace_all(
            {table: self.run.stamp(df, model_name) for table, df in marts.items()}
        )

    def exists(self, name: str) -> bool:
        """Return whether a table or model has been committed under ``name``."""
        return bool(self.versions(name))

    def read(self, table: str, skip_versions: int = 0) -> DataFrame:
        """Read a snapshot of the table, omitting its first ``skip_versions`` versions. Later writes don't affect it."""
        return self._read_folders(table, self.versions(table)[skip_versions:])

    def appended_in_run(self, table: str) -> DataFrame:
        """Read the rows appended under the current run ID without scanning the rest of the table."""
        run_folders = [
            folder
            for folder in self.versions(table)[1:]
            if self.commit_note(folder)["run_id"] == self.run.run_id
        ]
        return self._read_folders(table, run_folders)

    def tables(self, layer: str) -> list[str]:
        """List the fully qualified names of the tables in a layer."""
        names = [
            f"{layer}/{name}" for name in self._files.names(f"{self.root}/{layer}")
        ]
        return [name for name in names if self.exists(name)]

    def report(self, name: str, values: Mapping[str, Any]) -> None:
        """Log a small summary and save it as ``reports/<name>/<number>.json``."""
        log.info("%s: %s", name, dict(values))
        self._journal(f"reports/{name}").add(
            {"run_id": self.run.run_id, "started_at": self.run.started_at, **values}
        )

    def report_row(self, name: str, summary_df: DataFrame) -> None:
        """Log and save a single-row aggregate as a report."""
        self.report(name, summary_df.first().asDict(recursive=True))

    def last_report(self, name: str) -> dict[str, Any] | None:
        """Return the latest report saved under ``name``, or None if there is none."""
        return self._journal(f"reports/{name}").last()

    def commit(
        self,
        name: str,
        write_fn: Callable[[str], None],
        note: Mapping[str, Any],
        base_folders: Sequence[str] = (),
    ) -> str:
        """Call ``write_fn`` on a new folder, then commit it on top of ``base_folders`` with ``note`` as metadata."""
        journal = self._journal(f"{name}/{JOURNAL_FOLDER}")
        folder = f"{self.root}/{name}/{len(journal) + 1:06d}-{'append' if base_folders else 'replace'}-{uuid4().hex[:8]}"
        write_fn(folder)
        self._files.write_json(
            f"{folder}/{COMMIT_FILE}", {"run_id": self.run.run_id, **note}
        )
        journal.add([path.rpartition("/")[2] for path in (*base_folders, folder)])
        log.info("wrote %s", folder)
        return folder

    def commit_note(self, folder: str) -> dict[str, Any]:
        """Return the commit metadata of a version folder."""
        return self._files.read_json(f"{folder}/{COMMIT_FILE}")

    def last_note(self, name: str) -> dict[str, Any]:
        """Return the metadata of a table's latest commit, or an empty dict if it has no commits."""
        versions = self.versions(name)
        return self.commit_note(versions[-1]) if versions else {}

    def versions(self, name: str) -> list[str]:
        """List the version folders in the current snapshot, oldest first."""
        journal_folder = f"{name}/{JOURNAL_FOLDER}"
        if not self._given_root and journal_folder not in self._journals:
            return []
        return [
            f"{self.root}/{name}/{folder}"
            for folder in self._journal(journal_folder).last() or ()
        ]

    def superseded(self, name: str) -> list[str]:
        """List replaced and orphaned folders, excluding any that may belong to a write in progress."""
        num_commits = len(self._journal(f"{name}/{JOURNAL_FOLDER}"))
        current_folders = self.versions(name)
        version_by_folder = {
            folder: folder.partition("-")[0]
            for folder in self._files.names(f"{self.root}/{name}")
        }
        candidates = (
            folder
            for folder, version in version_by_folder.items()
            if version.isdigit() and int(version) <= num_commits
        )
        return [
            path
            for folder in candidates
            if (path := f"{self.root}/{name}/{folder}") not in current_folders
        ]

    def _journal(self, folder: str) -> Journal:
        return self._journals.setdefault(
            folder, Journal(self._files, f"{self.root}/{folder}")
        )

    def _write(
        self,
        table: str,
        base_folders: Sequence[str],
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        note: Mapping[str, Any],
        measures: Formulas | None = None,
    ) -> DataFrame:
        file_format = note["format"]
        if file_format not in WRITE_OPTIONS:
            raise ValueError(
                f"tables are stored as {', '.join(WRITE_OPTIONS)}, not as {file_format}"
            )
        if note.get("buckets") and (file_format != "parquet" or note["partition_by"]):
            raise ValueError(
                "a bucketed table is stored as Parquet, without partitions"
            )
        schema = rows.schema
        if base_folders:
            schema = _merge_schemas(
                StructType.fromJson(self.commit_note(base_folders[-1])["schema"]),
                schema,
                table,
            )
        if measures:
            # In Spark 4.1, observe() makes a session, and thus its MLlib classifiers, unserialisable, so use a clone.
            rows = rebind_to_session(cloned_session := clone_session(self.spark), rows)
            if buckets := note.get("buckets"):
                # Upstream shuffles process as many rows as the bucketed write, so they need as many partitions.
                cloned_session.conf.set(
                    "spark.sql.shuffle.partitions",
                    max(get_shuffle_partitions(cloned_session), buckets.count),
                )
        # The partition ID as a final sort key lets a skewed key be split across several tasks.
        sorted_df = rows.orderBy(*order_by, spark_partition_id()) if order_by else rows
        # Observe in the final stage: only it counts each row exactly once, regardless of upstream sampling or retries.
        observed_df = (
            sorted_df.observe(
                observation := Observation(), *to_aliased_columns(measures)
            )
            if measures
            else sorted_df
        )
        writer = observed_df.write.format(file_format).options(
            **WRITE_OPTIONS[file_format]
        )
        if note.get("gzip"):
            writer = writer.options(**_GZIP_OPTIONS)
        metadata = {**note, "schema": schema.jsonValue()}

        def save(folder: str) -> None:
            if note.get("buckets"):
                note["buckets"].save(self.spark, writer, folder)
            else:
                writer.partitionBy(*note["partition_by"]).save(folder)
            if measures:
                metadata["measures"] = observation.get

        return self._scan(
            [self.commit(table, save, metadata, base_folders)], rows.schema, note
        )

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(
                f"the warehouse at {self.root} has no table {table}"
            )
        metadata = self.commit_note(folders[-1])
        return self._scan(folders, StructType.fromJson(metadata["schema"]), metadata)

    def _scan(
        self, folders: list[str], schema: StructType, layout: Mapping[str, Any]
    ) -> DataFrame:
        if layout.get("buckets"):
            return Buckets(*layout["buckets"]).scan(self.spark, *folders, schema)
        reader = (
            self.spark.read.format(layout["format"])
            .options(**READ_OPTIONS[layout["format"]])
            .schema(schema)
        )
        # Spark's partition discovery supports only one root path at a time.
        df = reduce(
            DataFrame.unionByName,
            map(reader.load, folders if layout.get("partition_by") else [folders]),
        )
        return df if df.columns == schema.names else df.select(*schema.names)


def _merge_schemas(
    existing_schema: StructType, new_schema: StructType, table: str
) -> StructType:
    """Append new columns to the existing schema, raising ValueError if a column's type has changed."""
    existing_types = {
        column.name: column.dataType.simpleString() for column in existing_schema
    }
    for column in new_schema:
        new_type = column.dataType.simpleString()
        if existing_types.get(column.name, new_type) != new_type:
            raise ValueError(
                f"{table}.{column.name} is {existing_types[column.name]} and cannot take {new_type}"
            )
    return StructType(
        [
            *existing_schema,
            *(column for column in new_schema if column.name not in existing_types),
        ]
    )
