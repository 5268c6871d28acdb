"""Relational databases over JDBC: the source extract and the warehouse publish.

These need the database's JDBC driver on the cluster classpath. Reads are split into
parallel range queries on a numeric column; writes go through Spark's batched JDBC
writer. The final swap of a refresh runs as one transaction from the Spark driver, so
readers of the warehouse table see the old rows or the new rows, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_options(
    url: str,
    table_or_query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> dict[str, str]:
    """The options of a JDBC read. A SELECT is read as a derived table, because only tables
    can be split into ranges."""
    source = table_or_query.strip().rstrip(";")
    if source[:6].lower() == "select":
        source = f"({source}) extracted"
    options = {"url": url, "dbtable": source, **(properties or {})}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs both bounds")
        options |= {"partitionColumn": partition_column, "lowerBound": lower_bound, "upperBound": upper_bound, "numPartitions": num_partitions}
    return {k: str(v) for k, v in options.items()}


def extract_jdbc(spark: SparkSession, url: str, table_or_query: str, columns=None, **options) -> DataFrame:
    """Snapshot a table, or the result of a SQL query (text starting with SELECT).

    With a partition column and bounds (see `read_options`), the read is split into
    `num_partitions` range queries that run in parallel; rows outside the bounds are in the
    first and last of them. Filters and column pruning are pushed into each query. `columns`
    keeps the declared ones that exist.
    """
    df = spark.read.format("jdbc").options(**read_options(url, table_or_query, **options)).load()
    return df if columns is None else select_declared(df, columns)


def select_declared(df: DataFrame, columns) -> DataFrame:
    """Keep the declared columns that exist, in declared order; all columns when none
    of them exists."""
    present = [c for c in columns if c in df.columns]
    return df.select(*present) if present else df


def publish_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Create a missing warehouse table from `df` and load it in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("errorifexists").save()


def _connection(spark: SparkSession, url: str, properties: dict | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, props)


def refresh_table_jdbc(
    spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000
) -> None:
    """Replace all rows of an existing warehouse table and keep its definition.

    The target's columns are read from the database and matched by name; if `df`
    lacks one, this fails before anything is written. The rows go to a staging table
    first, then one transaction deletes the old rows, inserts the staged ones and
    drops the stage.
    """
    conn = _connection(spark, url, properties)
    try:
        meta = conn.getMetaData().getColumns(None, None, table, None)
        target_cols = []
        while meta.next():
            target_cols.append(meta.getString("COLUMN_NAME"))
        if not target_cols:
            raise ValueError(f"warehouse table {table} does not exist")
        missing = [c for c in target_cols if c not in df.columns]
        if missing:
            raise ValueError(f"{table}: columns {missing} are missing from the new rows")
        stage = f"{table}_stage_{uuid.uuid4().hex[:8]}"
        writer = (
            df.select(*target_cols).write.format("jdbc").option("url", url).option("dbtable", stage)
            .option("batchsize", batch_size)
        )
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        writer.mode("errorifexists").save()
        cols = ", ".join(target_cols)
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DELETE FROM {table}")
            stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}")
            stmt.executeUpdate(f"DROP TABLE {stage}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
    finally:
        conn.close()
