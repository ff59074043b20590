"""Where the three warehouse tables live: Parquet folders or an external SQL database.

All stores offer the same small surface: ``create_if_absent()``, ``read(table)``, ``matching(order_ids)`` and
``append(table, rows)``.  Tables are insert-only; nothing is ever updated or deleted.

A Parquet store may be seeded with tables an earlier loader left (``seed``): reads return the seed
rows plus everything appended since, and appends go only to the store's own folder, so the seed is
never copied or changed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCTS = "products"
ORDERS = "orders"
TRANSACTIONS = "transactions"
TABLES = (PRODUCTS, ORDERS, TRANSACTIONS)

SCHEMAS = {
    PRODUCTS: T.StructType([
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_name", T.StringType(), False),
        T.StructField("product_price", T.DecimalType(7, 2), False),
    ]),
    ORDERS: T.StructType([
        T.StructField("order_id", T.StringType(), False),
        T.StructField("store_name", T.StringType(), False),
        T.StructField("datetime", T.TimestampNTZType(), False),
        T.StructField("total_amount_spent", T.DecimalType(7, 2), False),
    ]),
    TRANSACTIONS: T.StructType([
        T.StructField("order_id", T.StringType(), True),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_quantity", T.IntegerType(), True),
        T.StructField("transaction_price", T.DecimalType(7, 2), False),
    ]),
}

# Column DDL for an external database, in the same order as SCHEMAS.
JDBC_DDL = {
    PRODUCTS: "product_id BIGINT NOT NULL, product_name VARCHAR(100) NOT NULL, "
              "product_price DECIMAL(7,2) NOT NULL",
    ORDERS: "order_id VARCHAR(17) NOT NULL, store_name VARCHAR(70) NOT NULL, "
            "datetime TIMESTAMP NOT NULL, total_amount_spent DECIMAL(7,2) NOT NULL",
    TRANSACTIONS: "order_id VARCHAR(17), product_id BIGINT NOT NULL, product_quantity INT, "
                  "transaction_price DECIMAL(7,2) NOT NULL",
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a DataFrame to a warehouse table's columns, in order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


class Warehouse:
    """What a load asks of a store besides reading and appending."""

    def matching(self, order_ids: DataFrame) -> dict[str, DataFrame]:
        """Stored orders and transactions, all those with one of ``order_ids`` among them."""
        return {t: self.read(t) for t in (ORDERS, TRANSACTIONS)}


class ParquetWarehouse(Warehouse):
    """Warehouse tables as Parquet folders under ``root``; optionally seeded with stored tables."""

    def __init__(self, spark: SparkSession, root: str, seed: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.seed = dict(seed or {})

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def create_if_absent(self) -> None:
        for t in TABLES:
            empty = self.spark.createDataFrame([], SCHEMAS[t])
            empty.write.mode("ignore").parquet(self.path(t))

    def read(self, table: str) -> DataFrame:
        own = self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        if table in self.seed:
            stored = conform(self.spark.read.parquet(self.seed[table]), table)
            return stored.unionByName(own)
        return own

    def append(self, table: str, rows: DataFrame) -> None:
        conform(rows, table).write.mode("append").parquet(self.path(table))


class BucketedWarehouse(ParquetWarehouse):
    """A Parquet warehouse whose orders and transactions lie in folders by a hash of their order id.

    A small load then reads only the folders that its own order ids fall into, however much is stored.  ``fill`` copies
    the tables of another store once.  Each append writes at most one file per folder and task; more ``buckets`` mean
    less to read for a load and more files.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        super().__init__(spark, root)
        self.buckets = buckets

    def fill(self, other: Warehouse) -> None:
        for table in TABLES:
            self.append(table, other.read(table))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*SCHEMAS[table], T.StructField("bucket", T.IntegerType())])).parquet(self.path(table))

    def create_if_absent(self) -> None:
        for table in TABLES:
            empty = self.spark.createDataFrame([], SCHEMAS[table])
            if table == PRODUCTS:
                empty.write.mode("ignore").parquet(self.path(table))
            else:
                empty.withColumn("bucket", self._bucket()).write.mode("ignore").partitionBy("bucket").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return super().read(table) if table == PRODUCTS else self._stored(table).drop("bucket")

    def matching(self, order_ids: DataFrame) -> dict[str, DataFrame]:
        """Orders and transactions in the folders of ``order_ids``; the list of folders is bounded by their number."""
        folders = [r[0] for r in order_ids.select(self._bucket()).distinct().collect()]
        return {t: self._stored(t).filter(F.col("bucket").isin(folders)).drop("bucket") for t in (ORDERS, TRANSACTIONS)}

    def append(self, table: str, rows: DataFrame) -> None:
        if table == PRODUCTS:
            return super().append(table, rows)
        (conform(rows, table).withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
         .write.mode("append").partitionBy("bucket").parquet(self.path(table)))


class JdbcWarehouse(Warehouse):
    """Warehouse tables in an external SQL database reached through JDBC.

    ``options`` are passed to the JDBC source as they are (driver, user, password ...).
    """

    def __init__(self, spark: SparkSession, url: str, options: dict[str, str] | None = None,
                 prefix: str = ""):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.prefix = prefix

    def name(self, table: str) -> str:
        return f"{self.prefix}{table}"

    def _exists(self, table: str) -> bool:
        probe = f"(SELECT * FROM {self.name(table)} WHERE 1 = 0) probe"
        try:
            self.spark.read.jdbc(self.url, probe, properties=self.options).schema
            return True
        except Exception as err:  # the database answers "no such table" in its own words
            if "does not exist" in str(err).lower() or "not found" in str(err).lower():
                return False
            raise

    def create_if_absent(self) -> None:
        for t in TABLES:
            if not self._exists(t):
                (self.spark.createDataFrame([], SCHEMAS[t]).write
                 .option("createTableColumnTypes", _create_types(t))
                 .jdbc(self.url, self.name(t), mode="append", properties=self.options))

    def read(self, table: str) -> DataFrame:
        return conform(self.spark.read.jdbc(self.url, self.name(table), properties=self.options), table)

    def append(self, table: str, rows: DataFrame) -> None:
        conform(rows, table).write.jdbc(self.url, self.name(table), mode="append",
                                        properties=self.options)


def _create_types(table: str) -> str:
    # The JDBC writer takes column types without NOT NULL; nullability comes from the schema.
    return ", ".join(part.replace(" NOT NULL", "") for part in JDBC_DDL[table].split(", "))
