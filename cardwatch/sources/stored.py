"""Stored tables: Parquet tables of Spark's catalog whose partitions are replaced in one step.

A write puts its partitions into a new folder of the table. The catalog then
lets each partition lie there: ``ALTER TABLE ... SET LOCATION``. A crash before
that leaves the table as it was, and a reader keeps the files it started with.
Files that no longer belong to the table stay until its owner removes them.

Tables are known by their name for as long as the session's catalog lives;
lasting tables need a metastore. Use one writer a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch.session import run_folder

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Ids and card numbers are most of a record; this codec shortens their digits, the default one hardly does.
COMPRESSION = "zstd"


def new_name(purpose: str) -> str:
    """A table name that no other run uses."""
    return f"{purpose}_{uuid.uuid4().hex}"


def create_table(spark: SparkSession, table: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Create the table below the session's shared folder, unless it exists."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
                  f"LOCATION '{run_folder(spark, table)}'")


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is now; filters on partition columns prune files."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def write_files(df: DataFrame, table: str, partition_by: Sequence[str]) -> dict[str, str]:
    """Write ``df`` beside the table's present files; return the folder of each partition for :func:`switch`."""
    spark = df.sparkSession
    root = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()["data_type"]
    folder = f"{root}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(folder, compression=COMPRESSION)
    files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    partitions = {unquote(file).split(f"{folder.rsplit('/', 1)[1]}/", 1)[1].rsplit("/", 1)[0] for file in files}
    return {partition: f"{folder}/{partition}" for partition in partitions}


def specification(partition: str) -> str:
    """``kind=a/date=2026-02-01`` as the catalog's statements write it."""
    pairs = [part.split("=", 1) for part in partition.split("/")]
    return ", ".join(f"`{name}`={'null' if value == NO_VALUE else quoted(unquote(value))}" for name, value in pairs)


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def switch(spark: SparkSession, table: str, folders: dict[str, str]) -> None:
    """Let each partition lie in its folder from now on."""
    known = {row["partition"] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    new = [f"PARTITION ({specification(p)}) LOCATION {quoted(f)}" for p, f in folders.items() if p not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    for partition in folders.keys() & known:
        spark.sql(f"ALTER TABLE {table} PARTITION ({specification(partition)}) SET LOCATION {quoted(folders[partition])}")


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows of; others stay. ``df`` may read the table itself."""
    create_table(df.sparkSession, table, df.schema, partition_by)
    switch(df.sparkSession, table, write_files(df, table, partition_by))


def drop_partitions(spark: SparkSession, table: str, partitions: Iterable[str]) -> None:
    """Take partitions out of the table."""
    if chosen := ", ".join(f"PARTITION ({specification(p)})" for p in partitions):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {chosen}")
