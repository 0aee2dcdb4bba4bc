"""Catalog tables over capacity files whose columns are added and reordered.

A schema registry keeps the columns of every table in the order in which they
were first met, one stored version per change.  Files are written with the
columns of their table in that order, so what a file lacks stays empty and all
files of a table read alike.  Sheets that share a table name share the table.

The files of a day lie side by side in its partition, so folders and partitions
grow with the calendar and not with the number of files.
"""

from __future__ import annotations

import itertools
import re
import sys
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.streaming import changelog

# Executors receive this module's code with the task, so it needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Folders below a table's own: its partitions.
PARTITIONS = {"sheet": "string", "year": "int", "month": "int", "day": "int"}
VERSION = "table_name string, version int, since date, columns array<struct<name:string,type:string>>"


class SchemaRegistry:
    """Versions of table schemas under ``folder``: (table_name, version, since, columns)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> DataFrame:
        if not changelog.exists(self.spark, self.folder):
            return self.spark.createDataFrame([], VERSION)
        return self.spark.read.parquet(self.folder).drop("batch_id")

    def current(self) -> DataFrame:
        last = self.versions().groupBy("table_name").agg(F.max_by(F.struct("version", "columns"), "version").alias("v"))
        return last.select("table_name", "v.*")

    def merge(self, discovered: DataFrame) -> DataFrame:
        """Add newly seen columns (as ``table_discovery`` lists them) and return the current schemas.

        Each date on which files brought new columns makes a version; so does
        a column that turns from numbers to text.
        """
        found = discovered.groupBy("table_name").agg(F.array_sort(F.collect_list(
            F.struct("first_seen", "position", F.col("column_name").alias("name"), F.col("data_type").alias("type")))).alias("found"))
        known = F.coalesce("columns", F.array().cast("array<struct<name:string,type:string>>"))
        text = lambda c: F.exists("found", lambda f: (f["name"] == c["name"]) & (f["type"] == "string"))
        retyped = F.transform("known", lambda c: F.struct(c["name"].alias("name"), F.when(text(c), "string").otherwise(c["type"]).alias("type")))
        added = F.filter("found", lambda f: ~F.exists("known", lambda c: c["name"] == f["name"]))
        merged = found.join(self.current(), "table_name", "left").withColumn("known", known).select(
            "table_name", "version", "known", retyped.alias("retyped"), added.alias("added"))
        dates = F.array_sort(F.array_distinct(F.col("added.first_seen")))
        steps = F.when(F.size("added") > 0, dates).when(F.col("retyped") != F.col("known"), F.array(F.lit(None).cast("date")))
        until = F.transform(F.filter("added", lambda f: f["first_seen"] <= F.col("since")), lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type")))
        changes = merged.select("*", F.posexplode(steps).alias("step", "since")).select(
            "table_name", (F.coalesce("version", F.lit(0)) + F.col("step") + 1).alias("version"), "since", F.concat("retyped", until).alias("columns"))
        changelog.write_batch(changes, self.folder, changelog.next_batch(self.spark, self.folder))
        return self.current()


def _csv_line(cells: Column) -> Column:
    """Cells as CSV text; those with a comma, quote or line break are quoted."""
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.array_join(F.transform(cells, lambda c: F.when(c.rlike(r'[",\r\n]'), quoted(c)).otherwise(F.coalesce(c, F.lit("")))), ",")


def _escaped(value: str) -> str:
    """Text as part of a path; Spark reads ``%XX`` in partition folders back as the character."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{}\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)


def partition_folder(column: str, value: str | int | None) -> str:
    """The folder of a partition value, named as Spark names it."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value in (None, '') else _escaped(str(value))}"


def _write_sorted(rows: Iterator[Row], path: str, parts: list[str]) -> None:
    """Write each run of rows with equal ``parts`` and ``file`` as one file; readers see it when it is whole."""
    store, root = fs.FileSystem.from_uri(path)
    made = set()
    for (*values, file), lines in itertools.groupby(rows, key=lambda r: r[:len(parts) + 1]):
        folder = "/".join([root, *map(partition_folder, parts, values)])
        if folder not in made:
            store.create_dir(folder)
            made.add(folder)
        # Spark's readers pass over names that begin with a dot.
        unfinished = f"{folder}/.{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as out:
            for line in lines:
                out.write(f"{line.value}\n".encode("utf-8"))
        store.move(unfinished, f"{folder}/file-{_escaped(file)}.csv")


def write_files(rows: DataFrame, schemas: DataFrame, path: str) -> None:
    """One headed CSV per sheet and file under feed/table_name/sheet/year/month/day.

    ``rows`` has these columns, ``file``, ``row_no`` (the least in a file is
    its header) and ``values``, a map from column name to text.  A file written
    again replaces itself.
    """
    parts = ["feed", "table_name", *PARTITIONS]
    names = F.col("columns.name")
    cells = F.when(F.col("row_no") <= 1, names).otherwise(F.transform(names, lambda n: F.element_at("values", n)))
    lines = rows.join(schemas.select("table_name", "columns"), "table_name").select(*parts, "file", "row_no", _csv_line(cells).alias("value"))
    # Making a file takes far longer than filling it.  A fixed number of tasks keeps Spark from merging many small files into one task.
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = lines.repartition(tasks, *parts, "file").sortWithinPartitions(*parts, "file", "row_no")
    ordered.select(*parts, "file", "value").foreachPartition(lambda found: _write_sorted(found, path, parts))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def catalog_name(table_name: str) -> str:
    """The catalog takes letters, digits and underscores only; other characters become underscores."""
    return "".join(c if c.isascii() and (c.isalnum() or c == "_") else "_" for c in table_name)


def _column_list(columns: list) -> list[tuple[str, str]]:
    """Names that differ from each other and from the partitions in more than case."""
    taken, made = set(PARTITIONS), []
    for column in columns:
        name = column["name"]
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        made.append((name, column["type"]))
    return made


def register_table(spark: SparkSession, table_name: str, columns: list, path: str) -> None:
    """Name a folder of ``write_files`` in the catalog with these columns, and make all its partitions readable.

    A table that exists with other columns or over another folder is named
    anew; its files stay.  Partitions that are known already stay as they are.
    """
    name, wanted = _quoted(catalog_name(table_name)), _column_list(columns)
    if spark.catalog.tableExists(name):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
        held = [(c.name, c.dataType) for c in spark.catalog.listColumns(name) if not c.isPartition]
        if held != wanted or location.removeprefix("file:").lstrip("/") != path.removeprefix("file:").lstrip("/"):
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        fields = ", ".join(f"{_quoted(n)} {t}" for n, t in [*wanted, *PARTITIONS.items()])
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({fields}) USING csv OPTIONS (header 'true', multiLine 'true', escape '\"') "
                  f"PARTITIONED BY ({', '.join(PARTITIONS)}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def publish(spark: SparkSession, rows: DataFrame, discovered: DataFrame, folder: str) -> None:
    """Write ``rows`` as table files under ``folder`` and register their tables with all columns ever seen.

    Only table names and their columns reach the driver.
    """
    schemas = SchemaRegistry(spark, f"{folder}/schemas").merge(discovered)
    write_files(rows, schemas, f"{folder}/files")
    for t in rows.select("feed", "table_name").distinct().join(schemas, "table_name").collect():
        place = "/".join(partition_folder(c, t[c]) for c in ("feed", "table_name"))
        register_table(spark, t.table_name, t["columns"], f"{folder}/files/{place}")
