"""Writing tables.  Derived tables are fully replaced; raw tables only grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.session import run_folder
from trackwise.sources.releases import Written, release, released, write_more, write_new


def overwrite_table(df: DataFrame, root: str, name: str) -> None:
    """Replace the table ``name`` under ``root`` with ``df``.

    Until ``df`` is written as a whole, and if that fails, readers get the old table.
    """
    release(df.sparkSession, root, write_new(df, root, name))


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Add ``df``'s rows to the table ``name``, all of them or none; existing rows are untouched."""
    release(df.sparkSession, root, write_more(df, root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    folders = released(spark, root, name)
    if not folders:
        raise ValueError(f"no table {name} under {root}")
    return spark.read.parquet(*folders.values())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read from there.

    Later steps then read finished files: costly work runs once, and a lost
    executor costs a reread instead of a recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the catalog namespace if it is absent."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def register_table(spark: SparkSession, namespace: str, root: str, written: Written) -> None:
    """Make a written table readable as ``namespace.name``.

    The catalog only points to the files; a table registered before is pointed to the new ones.
    """
    table, path = f"`{namespace}`.`{written.name}`", f"{root}/{written.folder}".replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def write_markdown(digests: DataFrame, path: str) -> None:
    """Store each digest's Markdown ``text`` under a folder per ``report_date``."""
    (
        digests.select("report_date", "text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .text(path)
    )


def read_markdown(spark: SparkSession, path: str) -> DataFrame:
    """Stored digests back as ``report_date, text``, one row per file, each file read whole.

    The writer ends each text with one line feed, which is taken off again.
    """
    return spark.read.schema("value string, report_date date").text(path, wholetext=True).select(
        "report_date", F.expr("left(value, length(value) - 1)").alias("text")
    )
