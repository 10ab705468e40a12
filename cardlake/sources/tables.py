"""Reading source tables: whole snapshots, increments above a cursor, and stored tables.

A *source* is either a folder of Parquet tables (one ``<name>.parquet`` per
table) or a JDBC database. Both are read with the declared schema, so the read
is the same however it is split across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import schemas


@dataclass(frozen=True)
class ParquetSource:
    """A folder holding one Parquet table per name, e.g. ``<root>/bank_card.parquet``."""

    root: str
    prefix: str = "bank_"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class JdbcSource:
    """A relational source read over JDBC, split on the table's numeric key.

    ``bounds`` maps a table to ``(lower, upper)`` key bounds so that the read is
    spread over ``partitions`` tasks; for a table without given bounds they are
    asked of the database (``MIN``/``MAX`` of the key) before the read.
    ``tables`` maps an entity to its qualified table name when that is not
    ``<schema_name>.<entity>``.
    """

    url: str
    properties: dict = field(default_factory=dict)
    schema_name: str = "public"
    partitions: int = 64
    bounds: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)

    def table_name(self, entity: str) -> str:
        return self.tables.get(entity, f"{self.schema_name}.{entity}")


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the stored table ``name`` under ``root`` with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(ParquetSource(root).path(name))


def snapshot_extract(spark: SparkSession, source, table: str) -> DataFrame:
    """Read a whole source table with its declared column list and types.

    ``table`` is a source entity (``customer``, ``account``, ``card``,
    ``terminal`` or ``transaction``). Nothing is inferred: the declared columns
    come back in declared order, values unchanged.
    """
    schema, key = schemas.SOURCES[table]
    columns = [f.name for f in schema.fields]
    if isinstance(source, JdbcSource):
        bounds = source.bounds.get(table) or _key_bounds(spark, source, table, key)
        reader = _jdbc_reader(spark, source).option("dbtable", source.table_name(table))
        if bounds is not None and bounds[0] is not None:
            lo, hi = bounds
            reader = (reader.option("partitionColumn", key).option("lowerBound", lo)
                      .option("upperBound", hi).option("numPartitions", source.partitions))
        df = reader.option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)).load()
        return df.select(*[F.col(c).cast(schema[c].dataType) for c in columns])
    if isinstance(source, str):
        source = ParquetSource(source)
    return spark.read.schema(schema).parquet(source.path(source.prefix + table)).select(*columns)


def _jdbc_reader(spark: SparkSession, source: JdbcSource):
    reader = spark.read.format("jdbc").option("url", source.url)
    for k, v in source.properties.items():
        reader = reader.option(k, v)
    return reader


def _key_bounds(spark: SparkSession, source: JdbcSource, table: str, key: str):
    """The key's lowest and highest value, computed by the database; None when the read is not split.

    Aggregate pushdown is requested, so where the database's dialect supports
    it (PostgreSQL does) only one row crosses the wire; elsewhere Spark reads
    the key column alone to compute them. Give ``bounds`` to skip this step.
    """
    if source.partitions <= 1:
        return None
    keys = (_jdbc_reader(spark, source).option("dbtable", source.table_name(table))
            .option("pushDownAggregate", "true").load().select(key))
    row = keys.agg(F.min(key), F.max(key)).first()
    return (row[0], row[1]) if row is not None else None


def incremental_extract(source_txn: DataFrame, last_id: int, id_col: str = "txn_id") -> DataFrame:
    """Source rows whose id is strictly above the load cursor ``last_id``.

    The cursor is a literal, so the predicate reaches the scan: Parquet skips
    row groups by their statistics and JDBC sends it to the database.
    """
    return source_txn.where(F.col(id_col) > F.lit(int(last_id)))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at ``path``, asked of the path's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table at ``path``, or an empty table of ``schema`` when there is none."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return spark.createDataFrame([], schema)
