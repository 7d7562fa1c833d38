"""Reading corpus tables and storing intermediate ones where every executor sees them."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.session import work_folder


#: Rows that Python workers get at a time.  Texts are long, and Spark's default of 10,000
#: rows takes a worker and its executor hundreds of megabytes.
BATCH = ("spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the corpus; makes the session hand out small batches unless it has its own size."""
    setting, default, small = BATCH
    if spark.conf.get(setting) == default:
        spark.conf.set(setting, small)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


#: Makes Spark delete a query's shuffle files when the query ends, not when the driver
#: collects its garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders of the tables stored since the innermost ``finished`` began, if one has.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def _note(folder: str) -> None:
    if _on_the_way.get() is not None:
        _on_the_way.get().append(folder)


def stored(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and the shuffle files behind ``df`` can go.  Readers that filter by a column
    of ``partition_by`` read only its files.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, purpose)
    _note(path)
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.unset(CLEAN_UP) if before is None else spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def with_groups(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row for each value of ``keys``.

    Packed into one column, the keys do not fit the partitioning in which the
    groups were counted.  So both sides are shuffled for the join alone, and
    adaptive execution can split a hot group among tasks.
    """
    packed = F.struct(*keys).alias("group_key")
    others = lambda df: [c for c in df.columns if c not in keys]
    return rows.select(packed, *others(rows)).join(
        groups.select(packed, *others(groups)), "group_key"
    ).select("group_key.*", *others(rows), *others(groups))


def finished(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The table that ``build`` returns, stored; the tables that it stored on the way are deleted."""
    outer = _on_the_way.set([])
    try:
        result = stored(build(), purpose)
        *made, kept = _on_the_way.get()
    finally:
        _on_the_way.reset(outer)
    _note(kept)
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result
