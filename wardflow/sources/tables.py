"""Parquet tables with a declared schema and, for those that grow over time, a partition column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wardflow.functions.keys import pack_keys, unpack_keys
from wardflow.functions.times import utc_date
from wardflow.sources import files

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, adding missing ones as typed nulls."""
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return df.withColumns(missing_columns).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_columns(spark.range(0).limit(0), schema)


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives its value.

    Rebalancing before a write coalesces a small partition into one file and splits a large one
    across tasks. That shuffle is unnecessary when each write targets a single partition. The
    ``hash_keys`` columns are packed for the shuffle.
    """

    column: str
    value: Callable[[], Column]
    rebalance: bool = True
    hash_keys: Sequence[str] = ()

    @classmethod
    def by_column(cls, column: str, hash_keys: Sequence[str] = ()) -> "Partitioning":
        return cls(column, lambda: F.col(column), hash_keys=hash_keys)

    @classmethod
    def by_date_of(cls, timestamp_column: str, column: str) -> "Partitioning":
        return cls(column, lambda: utc_date(timestamp_column))

    def folder(self, value: Column) -> Column:
        value_str = F.ifnull(value.cast("string"), F.lit(_NULL_PARTITION))
        return F.concat(F.lit(f"{self.column}="), value_str)

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the partition directory names for the rows in ``df``, as ``column=value``."""
        return {
            name
            for (name,) in df.select(self.folder(self.value())).distinct().collect()
        }


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files.

    Reads apply the declared schema, so columns missing from older files are read as null and no
    file footer is opened at planning time. ``compression`` defaults to the session's codec.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    compression: str | None = None

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the declared columns. ``predicate`` may also use the partition column for pruning."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        if predicate is not None:
            df = self._with_partition_column(df).filter(predicate)
        return df.to(self.schema)

    def read_or_empty(self, predicate: Column | None = None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return (
            self.read(predicate)
            if self.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows in ``df`` belong to."""
        partition_dir = self.partitioning.folder(F.col(self.partitioning.column))
        return self.read_or_empty(partition_dir.isin(self.partitioning.folders_of(df)))

    def stream(self, **options: str) -> DataFrame:
        """Read the table as a stream, processing each file once as it appears."""
        path = self.path
        if files.is_file(self.spark, path):
            # File streams accept only directories and globs, so match a single file with a glob.
            parent_dir, _, name = files.qualify_path(self.spark, path).rpartition("/")
            path = f"{parent_dir}/{{{name}}}"
        reader = self.spark.readStream.schema(self.schema).options(**options)
        if not (self.partitioning and self.partitioning.column in self.schema.names):
            # Disable partition discovery, or a partition added after startup would change the schema.
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(path).select(self.schema.names)

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table from ``df``, or empty if omitted. An existing table is left unchanged."""
        if not files.is_committed(self.spark, self.path):
            self.replace(create_empty_df(self.spark, self.schema) if df is None else df)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if unpartitioned."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def stream_writer(
        self, df: DataFrame, files_per_partition: int | None = None
    ) -> DataStreamWriter:
        """Build an exactly-once writer that appends the streaming ``df`` to the table.

        Each task in a micro-batch writes one file to every partition it has rows for. If set,
        ``files_per_partition`` caps that file count by repartitioning first.
        """
        df = self._with_partition_column(conform_columns(df, self.schema))
        if files_per_partition:
            salt = F.spark_partition_id() % files_per_partition
            df = df.withColumn("_salt", salt).repartition(
                self.partitioning.column, "_salt"
            )
        writer = df.drop("_salt").writeStream
        if self.partitioning:
            writer = writer.partitionBy(self.partitioning.column)
        return writer.format("parquet").outputMode("append").option("path", self.path)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema, add the partition column and rebalance if configured."""
        df = self._with_partition_column(conform_columns(df, self.schema))
        if not (self.partitioning and self.partitioning.rebalance):
            return df
        keys = self.partitioning.hash_keys
        return unpack_keys(
            pack_keys(df, keys).hint("rebalance", self.partitioning.column), keys
        )

    def _with_partition_column(self, df: DataFrame) -> DataFrame:
        if not self.partitioning or self.partitioning.column in df.columns:
            return df
        return df.withColumn(self.partitioning.column, self.partitioning.value())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self.gathered(df).write
        if self.compression:
            writer = writer.option("compression", self.compression)
        return (
            writer.partitionBy(self.partitioning.column)
            if self.partitioning
            else writer
        )
