"""Writing to the lake and the warehouse with explicit save modes.

Paths are URIs that Spark resolves, so the same calls write to a local
folder, HDFS or an object store, straight from the executors with no local
copy. Every writer refuses a target inside its own input, which would make a
rerun read its own output.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.session import unique_name, warehouse_dir

SAVE_MODES = ("errorifexists", "error", "append", "overwrite", "ignore")


def plain_path(path: str) -> str:
    """A path in one form, whether or not it names the local scheme or ends in a slash."""
    p = path[len("file:"):] if path.startswith("file:") else path
    while p.startswith("//"):
        p = p[1:]
    return p.rstrip("/")


def refuse_nested(target: str, *sources: str) -> None:
    """Fail when ``target`` is one of ``sources``, lies inside one or holds one."""
    t = plain_path(target)
    for source in sources:
        s = plain_path(source)
        if t == s or t.startswith(s + "/"):
            raise ValueError(f"output {target} lies inside the input {source}")
        if s.startswith(t + "/"):
            raise ValueError(f"output {target} holds the input {source}")


def _check_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    return mode


def _input_roots(df: DataFrame) -> list[str]:
    """Folders a write must stay out of: those of the frame's input files, or
    the table's own where they lie in its partitions (``column=value``)."""
    from urllib.parse import unquote
    folders = (unquote(plain_path(f)).rpartition("/")[0] for f in df.inputFiles())
    return sorted({re.split(r"/[^/=]+=", folder, maxsplit=1)[0] for folder in folders})


def write_lake_table(df: DataFrame, lake_root: str, dataset: str, name: str,
                     mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the Parquet table ``<lake_root>/<dataset>/<name>`` with
    an explicit save mode and optional partition columns; returns its path."""
    target = f"{lake_root.rstrip('/')}/{dataset}/{name}"
    refuse_nested(target, *_input_roots(df))
    writer = df.write.mode(_check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def refresh_raw_csv(df: DataFrame, target: str) -> str:
    """Replace the raw CSV copy at ``target`` with every record of ``df`` as
    text, header first; works on a first run with no earlier copy."""
    refuse_nested(target, *_input_roots(df))
    as_text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    (as_text.write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"').csv(target))
    return target


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw CSV copy read back with every column as text."""
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("multiLine", "true").option("escape", '"').csv(path))


def publish_table(df: DataFrame, table: str, mode: str = "errorifexists",
                  location_root: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Publish ``df`` under the catalog name ``table`` with an explicit save mode.

    The rows go to a new table of their own, with files in a new folder under
    ``location_root`` (the session's warehouse folder unless given), and ``table`` is a view
    over it. One change of the view moves all readers to the new rows when these are
    complete: at any moment they see all old or all new rows, partitioned or not, and a
    failed run leaves the old ones. An append adds its table to those that the view reads.

    Older tables and their files stay for readers that have begun, until somebody drops
    them; :func:`published_tables` names the ones in use. One job at a time may publish under a
    name. A table of that name from elsewhere can be appended to, but not overwritten.
    """
    spark = df.sparkSession
    mode = _check_mode(mode)
    exists = spark.catalog.tableExists(table)
    if exists and mode in ("errorifexists", "error"):
        raise ValueError(f"table {table} already exists")
    if exists and mode == "ignore":
        return
    if exists and spark.catalog.getTable(table).tableType != "VIEW":
        if mode != "append":
            raise ValueError(f"{table} was not published here and would be missing while it is replaced; drop it first")
        # insertInto goes by position; a partitioned table has its partition columns last.
        df.select(*[f"`{c}`" for c in spark.table(table).columns]).write.insertInto(table)
        return
    folder = f"{(location_root or warehouse_dir(spark)).rstrip('/')}/{unique_name(table.replace('.', '_'))}"
    if mode == "append" and exists:
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in spark.table(table).schema])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    switch_table(spark, table, folder, df.schema, partition_by, add=mode == "append")


def publish_together(frames: dict[str, DataFrame], spark: SparkSession, location_root: str | None = None) -> None:
    """Replace several published tables (by name) whose rows belong together.

    All files are complete before the first name moves to its new rows, so a failure while
    writing leaves every old table in force. See :func:`publish_table`.
    """
    for table in frames:
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
            raise ValueError(f"{table} was not published here and would be missing while it is replaced; drop it first")
    root = (location_root or warehouse_dir(spark)).rstrip("/")
    folders = {table: f"{root}/{unique_name(table.replace('.', '_'))}" for table in frames}
    for table, df in frames.items():
        df.write.mode("errorifexists").parquet(folders[table])
    for table, df in frames.items():
        switch_table(spark, table, folders[table], df.schema)


def published_tables(spark: SparkSession, table: str) -> list[str]:
    """The tables that the view ``table`` reads, in the order they were published."""
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return re.findall(r"FROM (\S+)", described["View Text"])


def switch_table(spark: SparkSession, table: str, folder: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), add: bool = False) -> None:
    """Make the view ``table`` read the Parquet files in ``folder``, whether or not it exists;
    with ``add``, besides what it reads already. See :func:`publish_table`."""
    version = unique_name(f"{table}_version")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    partitions = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet {partitions} LOCATION '{folder}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {version}")
    exists = spark.catalog.tableExists(table)
    read = [*(published_tables(spark, table) if add and exists else []), version]
    names = ", ".join(f"`{f.name}`" for f in schema)
    rows = " UNION ALL ".join(f"SELECT {names} FROM {one}" for one in read)
    # ALTER VIEW changes the catalog in one step; CREATE OR REPLACE VIEW drops the view first.
    spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {table} AS {rows}")


def require_connector(spark: SparkSession, fmt: str) -> None:
    """Fail when the session has no data source of that name."""
    try:
        spark.read.format(fmt).load()
    except Exception as error:
        if "DATA_SOURCE_NOT_FOUND" in str(error):
            raise ValueError(f"this session has no connector named {fmt!r}") from error
        # Others complain of missing options, which shows that they are there.


def connector_options(table: str, options: dict[str, str]) -> dict[str, str]:
    """A connector's options with the table's name under the one that ``table_option``
    names (``path`` unless given; ``table`` and ``dbtable`` are common)."""
    rest = {k: v for k, v in options.items() if k != "table_option"}
    return {**rest, options.get("table_option", "path"): table}


def save_with_connector(df: DataFrame, fmt: str, table: str, mode: str = "errorifexists", **options: str) -> DataFrame:
    """Write ``df`` through a data source that the session has (for example a warehouse
    connector on its class path) with an explicit save mode, and read the table back
    through it. For the options see :func:`connector_options`."""
    spark = df.sparkSession
    require_connector(spark, fmt)
    named = connector_options(table, options)
    df.write.format(fmt).mode(_check_mode(mode)).options(**named).save()
    return spark.read.format(fmt).options(**named).load()
