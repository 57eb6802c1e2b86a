"""Reading and writing the lead tables.

A table is addressed either by a path to a Parquet folder (or single file) or
by the name of a Parquet table in the session catalog. Reads use the declared
schemas (by column name). Staged rows leave the inbox by their files: a purge
moves the files that a run has loaded to a hidden folder of the table, so that
staging is empty for every reader. Streams leave their files in place and log
them there instead. Files are told apart by path, size and time of change, so one
that is replaced under the same name is new, and nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.schemas import DOCUMENTS_SCHEMA, LEAD_SCHEMA, STAGING_SCHEMA, TARGET_COLUMNS, TARGET_SCHEMA
from stageflow.session import path_exists
from stageflow.sources.changes import Change, Folder, TableFile

_LOGGED = "path string, size long, modified long"


@dataclass(frozen=True)
class LeadTables:
    """Locations of the staging inbox, the document index and the curated table."""

    staging: str
    documents: str
    target: str

    @classmethod
    def in_folder(cls, folder: str) -> "LeadTables":
        """The three tables stored as <folder>/<name>.parquet."""
        folder = folder.rstrip("/")
        return cls(
            staging=f"{folder}/lead_staging.parquet",
            documents=f"{folder}/raw_documents.parquet",
            target=f"{folder}/lead_target.parquet",
        )


_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*){0,2}$")


def is_catalog_table(spark: SparkSession, location: str) -> bool:
    """TRUE when `location` names an existing catalog table rather than a path."""
    return bool(_TABLE_NAME.match(location)) and spark.catalog.tableExists(location)


def _catalog_read(spark: SparkSession, name: str) -> DataFrame:
    # Pick up files other writers added since this session last listed them.
    spark.catalog.refreshTable(name)
    return spark.table(name)


def storage_path(spark: SparkSession, location: str) -> str:
    """The path that holds the files of a table."""
    if not is_catalog_table(spark, location):
        return location
    return spark.sql(f"DESCRIBE TABLE EXTENDED {location}").where("col_name = 'Location'").first()["data_type"]


def read_table(spark: SparkSession, location: str, schema) -> DataFrame:
    """The table's declared columns, in declared order."""
    if is_catalog_table(spark, location):
        return _catalog_read(spark, location).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(location)


def _log_path(folder: Folder) -> str:
    return f"{folder.root}/{folder.hidden}/loaded"


def read_staging(spark: SparkSession, location: str) -> DataFrame:
    """The rows waiting in staging: those of files that no stream has loaded."""
    if not path_exists(spark, _log_path(Folder.of(spark, storage_path(spark, location)))):
        return read_table(spark, location, STAGING_SCHEMA)
    return take_snapshot(spark, location).read(spark)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, DOCUMENTS_SCHEMA)


def read_target(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, TARGET_SCHEMA)


@dataclass(frozen=True)
class Snapshot:
    """The files of a table at one instant.

    Reading a snapshot never picks up files that landed after it was taken, so
    a run can count, load and later purge exactly the same rows.
    """

    location: str
    root: str
    files: tuple[TableFile, ...]

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(f"{self.root}/{f.path}" for f in self.files)

    def read(self, spark: SparkSession, schema=STAGING_SCHEMA) -> DataFrame:
        if not self.files:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*self.paths)


def take_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """The table's current data files, without those that a stream has loaded."""
    folder = Folder.of(spark, storage_path(spark, location))
    loaded = loaded_files(spark, location)
    return Snapshot(location, folder.root, tuple(f for f in folder.list(spark) if f not in loaded))


def loaded_files(spark: SparkSession, location: str) -> set[TableFile]:
    """The files that streams have loaded since the last purge."""
    path = _log_path(Folder.of(spark, storage_path(spark, location)))
    return {TableFile(*x) for x in spark.read.schema(_LOGGED).parquet(path).collect()} if path_exists(spark, path) else set()


def log_loaded(spark: SparkSession, location: str, files: Iterable[TableFile]) -> None:
    """Note that these files are loaded, so that no other run loads them again."""
    rows = spark.createDataFrame([astuple(f) for f in files], _LOGGED)
    rows.coalesce(1).write.mode("append").parquet(_log_path(Folder.of(spark, storage_path(spark, location))))


def _file_schemas(spark: SparkSession, files: tuple[str, ...]) -> list[T.StructType]:
    """Schemas that together have every column and type of the files: one,
    unless files disagree on a type."""
    try:
        return [spark.read.option("mergeSchema", "true").parquet(*files).schema]
    except (PySparkException, Py4JJavaError):
        if len(files) == 1:
            raise
    middle = len(files) // 2
    return _file_schemas(spark, files[:middle]) + _file_schemas(spark, files[middle:])


def _columns_with_gaps(spark: SparkSession, files: tuple[str, ...], fields: list[T.StructField]) -> set[str]:
    """The columns that a file with rows lacks.

    Such a file yields the column's default, here a value made up for this call,
    where a stored NULL stays NULL. It sorts after all ordinary text, so the
    statistics of files that have all columns let the scan pass over their rows.
    """
    token = uuid.uuid4()
    instant = f"TIMESTAMP '9998-01-01 00:00:00.{token.int % 10**6:06d}+00:00'"
    markers = {f.name: instant if isinstance(f.dataType, T.TimestampType) else f"'\U0010ffff{token.hex}'" for f in fields}
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": markers[f.name]}) for f in fields])
    lacks = {name: F.col(name) == F.expr(marker) for name, marker in markers.items()}
    found = spark.read.schema(marked).parquet(*files).where(reduce(or_, lacks.values()))
    gaps = found.agg(*(F.bool_or(x).alias(name) for name, x in lacks.items())).first()
    return {name for name in markers if gaps[name]}


def stored_schema(spark: SparkSession, snapshot: Snapshot, declared: T.StructType = LEAD_SCHEMA) -> T.StructType:
    """The schema as stored in all files of the snapshot, not the declared one.

    A declared column that any file with rows lacks is left out, and one that
    any file holds with another type has that type. Without files it is the
    schema of the table.
    """
    files = snapshot.paths
    if not files:
        by_name = is_catalog_table(spark, snapshot.location)
        return (_catalog_read(spark, snapshot.location) if by_name else spark.read.parquet(snapshot.location)).schema
    expected = {f.name: f.dataType for f in declared.fields}
    stored: dict[str, T.StructField] = {}
    for field in (f for schema in _file_schemas(spark, files) for f in schema.fields):
        if field.name not in stored or field.dataType != expected.get(field.name, field.dataType):
            stored[field.name] = field
    as_declared = [f for f in declared.fields if f.name in stored and stored[f.name].dataType == f.dataType]
    gaps = _columns_with_gaps(spark, files, as_declared) if as_declared else set()
    return T.StructType([f for name, f in stored.items() if name not in gaps])


def purge(spark: SparkSession, snapshot: Snapshot) -> None:
    """Take exactly the snapshot's rows out of staging, and those that streams
    have loaded. An empty file keeps the table readable with its schema. A file
    replaced since the snapshot stays."""
    path = storage_path(spark, snapshot.location)
    loaded = {*snapshot.files, *loaded_files(spark, snapshot.location)} & {*Folder.of(spark, path).list(spark)}
    if loaded:
        change = Change(spark, path, f"purge-{uuid.uuid4().hex}")
        change.replace(loaded)
        change.write(spark.createDataFrame([], STAGING_SCHEMA))
        change.record()
        change.carry_out()
        change.put_away("loaded")
        change.close()


def files_since(spark: SparkSession, snapshot: Snapshot) -> Snapshot:
    """The files of the table now that were not in `snapshot`."""
    now = take_snapshot(spark, snapshot.location)
    return Snapshot(now.location, now.root, tuple(f for f in now.files if f not in snapshot.files))


def append(df: DataFrame, location: str, columns=TARGET_COLUMNS) -> None:
    """Append rows to a table, columns matched by name."""
    rows = df.select(*columns)
    if is_catalog_table(rows.sparkSession, location):
        rows.write.mode("append").saveAsTable(location)
    else:
        rows.write.mode("append").parquet(location)
