"""Bed-capacity feeds: routing, snapshot dates, header-keyed records and ICU measures.

Workbook sheets and CSV reports have no fixed columns, so records carry a
``values`` map from header name to cell text.  The ICU measures read the
two adult ICU columns by name and cast them to decimal(18,4); junk such as
'--' or 'N/A' becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.numbers import CAPACITY_DECIMAL, to_capacity_decimal, to_integer
from carelake.functions.text import base_name, first_token, table_suffix
from carelake.functions.time import utc_date
from carelake.sources import csv_reports, workbooks as wb

# Feed key prefixes, feed names and catalog table prefixes, as routed by the service.
FEEDS = [
    ("juvare/cdph_idph/", "cdph_idph", "daily_cpdh_idph_"),
    ("juvare/daily_havbed/", "daily_havbed", "daily_have_bed_"),
    ("hhs/", "hhs", "hhs_"),
]
AVAILABILITY_PREFIX = "daily_have_bed_"
COVID_PREFIX = "daily_cpdh_idph_"
CAPACITY_COLUMN = "bed capacity: adult icu"
AVAILABILITY_COLUMN = "bed availability: adult icu"
COVID_COLUMN = "covids pts in icu status"
DEFAULT_CAST_COLUMNS = [CAPACITY_COLUMN, AVAILABILITY_COLUMN]
DEFAULT_REGION = "Region 11 - Lakeshore Hospitals"


def _dec(c: Column) -> Column:
    return c.cast(CAPACITY_DECIMAL)


# ---------------------------------------------------------------------------
# Routing and dates
# ---------------------------------------------------------------------------

def route(key: Column) -> tuple[Column, Column]:
    feed = F.lit(None).cast("string")
    prefix = F.lit(None).cast("string")
    for start, name, table_prefix in reversed(FEEDS):
        hit = key.startswith(start)
        feed = F.when(hit, F.lit(name)).otherwise(feed)
        prefix = F.when(hit, F.lit(table_prefix)).otherwise(prefix)
    return feed, prefix


def feed_route(keys: DataFrame) -> DataFrame:
    """Feed and table prefix of each capacity file; keys outside the feeds give no row."""
    feed, prefix = route(F.col("key"))
    return keys.select("key", base_name(F.col("key")).alias("file_name"), feed.alias("feed"),
                       prefix.alias("table_prefix")).where(F.col("feed").isNotNull())


def snapshot_date(files: DataFrame) -> DataFrame:
    """Snapshot date from the first token of the base name; names without a real date are quarantined."""
    token = first_token(base_name(F.col("key")))
    m = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    y = F.regexp_extract(token, m, 1)
    mo = F.regexp_extract(token, m, 2)
    d = F.regexp_extract(token, m, 3)
    shaped = token.rlike(m)
    candidate = F.try_to_date(F.concat_ws("-", y, F.lpad(mo, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")
    real = shaped & candidate.isNotNull() & (F.month(candidate) == mo.cast("int")) \
        & (F.dayofmonth(candidate) == d.cast("int"))
    ok = F.coalesce(real, F.lit(False))
    return files.select(
        "*", token.alias("token"),
        F.when(ok, y.cast("int")).alias("year"), F.when(ok, mo.cast("int")).alias("month"),
        F.when(ok, d.cast("int")).alias("day"), F.when(ok, candidate).alias("snapshot_date"),
        F.when(ok, "OK").otherwise("QUARANTINED").alias("status"),
    )


# ---------------------------------------------------------------------------
# Sheet records
# ---------------------------------------------------------------------------

def _unique_header(header: Column) -> Column:
    """Blank header cells become col_<n>; repeated names get the first free of _2, _3 and so on."""
    named = F.transform(header, lambda c, i: F.when(c == "", F.concat(F.lit("col_"), (i + 1).cast("string"))).otherwise(c))

    def free(taken: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(taken) + 2), lambda n: F.concat(name, F.lit("_"), n.cast("string")))
        return F.get(F.filter(numbered, lambda c: ~F.array_contains(taken, c)), 0)

    return F.aggregate(named, F.array().cast("array<string>"), lambda taken, name: F.concat(
        taken, F.array(F.when(F.array_contains(taken, name), free(taken, name)).otherwise(name))))


def sheet_records_full(workbook_table: DataFrame) -> DataFrame:
    """Header-keyed records of dated, routed workbooks, with sheet, arrival and header kept."""
    dated = snapshot_date(workbook_table.select("key", "arrived_at", "content")).where(F.col("status") == "OK")
    routed = feed_route(dated.select("key")).dropDuplicates(["key"])
    rows = wb.sheet_rows(dated.select("key", "arrived_at", "content")).where(F.col("error").isNull() & (F.col("row_no") >= 2) & F.col("header").isNotNull())
    names = _unique_header(F.col("header"))
    values = F.map_from_arrays(names, F.transform(F.col("header"), lambda _, i: F.coalesce(F.get(F.col("cells"), i), F.lit(""))))
    recs = rows.select("key", "arrived_at", "sheet", "sheet_index", "row_no", F.col("header"), names.alias("names"),
                       F.coalesce(F.get(F.col("cells"), 0), F.lit("")).alias("hospital"), values.alias("values"))
    out = snapshot_date(recs).join(routed, "key")
    return out.select(
        F.concat(F.col("table_prefix"), table_suffix(F.col("sheet"))).alias("table_name"),
        "key", "feed", "sheet", "snapshot_date", "arrived_at", "row_no", "hospital", "values", "header", "names")


def sheet_records(workbook_table: DataFrame) -> DataFrame:
    return sheet_records_full(workbook_table).select("table_name", "key", "snapshot_date", "row_no", "hospital", "values")


def capacity_cast(records: DataFrame, table_name: str | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """One row per record and listed column present: the raw text and its decimal value."""
    wanted = F.array(*[F.lit(c) for c in (columns or DEFAULT_CAST_COLUMNS)])
    recs = records if table_name is None else records.where(F.col("table_name") == table_name)
    present = recs.select("table_name", "key", "row_no", "hospital", "values",
                          F.explode(F.filter(wanted, lambda c: F.map_contains_key(F.col("values"), c))).alias("column_name"))
    raw = F.element_at(F.col("values"), F.col("column_name"))
    return present.select("table_name", "key", "row_no", "hospital", "column_name", raw.alias("raw"),
                          to_capacity_decimal(raw).alias("value"))


def file_date_filter(records: DataFrame, report_date: str) -> DataFrame:
    """Records whose snapshot date (built from year, month, day) equals ``report_date``."""
    file_date = F.make_date(F.year("snapshot_date"), F.month("snapshot_date"), F.dayofmonth("snapshot_date"))
    return records.select("table_name", "key", "row_no", "hospital", file_date.alias("file_date")).where(
        F.col("file_date") == F.to_date(F.lit(report_date)))


# ---------------------------------------------------------------------------
# ICU measures and reports
# ---------------------------------------------------------------------------

def icu_measures_full(records: DataFrame, only_availability: bool = True) -> DataFrame:
    """Occupied and available adult ICU beds per availability record (no clamping)."""
    avail = records.where(F.col("table_name").startswith(AVAILABILITY_PREFIX)) if only_availability else records
    cap = to_capacity_decimal(F.element_at(F.col("values"), F.lit(CAPACITY_COLUMN)))
    av = to_capacity_decimal(F.element_at(F.col("values"), F.lit(AVAILABILITY_COLUMN)))
    m = avail.withColumn("capacity", cap).withColumn("availability", av)
    occupied = _dec(F.col("capacity") - F.col("availability"))
    m = m.withColumn("occupied", occupied)
    return m.withColumn("available", _dec(F.col("capacity") - F.col("occupied")))


MEASURE_COLUMNS = ["table_name", "key", "row_no", "hospital", "snapshot_date", "capacity", "availability",
                   "occupied", "available"]


def icu_measures(records: DataFrame) -> DataFrame:
    return icu_measures_full(records).select(*MEASURE_COLUMNS)


def capacity_join(records: DataFrame) -> DataFrame:
    """Each availability snapshot left-joined to the COVID ICU census of its region, hospital and day.

    Per side and (sheet, hospital, snapshot_date) only the latest file counts
    (greatest arrived_at, then greatest key), with all of its rows.  Both
    sides come from one pass over the records: rows are first gathered per
    file (a hospital's rows of one file, a handful), then ``max_by`` picks
    each side's winning file per day.  Both steps are aggregations that
    combine map-side, so a busy day never gathers in one task, and the
    workbooks are parsed once.  Exploding the left rows, then the right rows
    (outer), gives exactly the rows of a left join.
    """
    is_left = F.col("table_name").startswith(AVAILABILITY_PREFIX)
    is_right = F.col("table_name").startswith(COVID_PREFIX)
    measured = icu_measures_full(records, only_availability=False).where(is_left | is_right)
    left_row = F.struct("capacity", "occupied", "available", "table_name", "key")
    right_row = F.struct(to_capacity_decimal(F.element_at(F.col("values"), F.lit(COVID_COLUMN))).alias("covid_icu"))
    day_keys = ["sheet", "hospital", "snapshot_date"]
    per_file = measured.groupBy(*day_keys, "arrived_at", "key").agg(
        F.collect_list(F.when(is_left, left_row)).alias("left_rows"),
        F.collect_list(F.when(is_right, right_row)).alias("right_rows"))
    order = F.struct("arrived_at", "key")
    per_day = per_file.groupBy(*day_keys).agg(
        F.max_by("left_rows", F.when(F.size("left_rows") > 0, order)).alias("left_rows"),
        F.max_by("right_rows", F.when(F.size("right_rows") > 0, order)).alias("right_rows"))
    lefts = per_day.where(F.col("left_rows").isNotNull()).select(
        *day_keys, F.explode("left_rows").alias("l"), "right_rows")
    joined = lefts.select(*day_keys, "l", F.explode_outer("right_rows").alias("r"))
    return joined.select(F.col("sheet").alias("region"), "hospital", "snapshot_date", "l.capacity", "l.occupied",
                         "l.available", "r.covid_icu", "l.table_name", "l.key")


def icu_report(joined: DataFrame, report_date: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Per hospital of one region and date: sums of capacity, occupied, available and COVID ICU."""
    day = joined.where((F.col("snapshot_date") == F.to_date(F.lit(report_date))) & (F.col("region") == region))
    return day.groupBy("hospital").agg(*[_dec(F.sum(c)).alias(c) for c in
                                         ["capacity", "occupied", "available", "covid_icu"]])


def region_icu_daily(joined: DataFrame) -> DataFrame:
    """Daily occupancy and COVID share per region over hospitals reporting a capacity."""
    reporting = joined.where(F.col("capacity").isNotNull())
    agg = reporting.groupBy("region", "snapshot_date").agg(
        F.count_distinct("hospital").alias("n_hospitals"),
        _dec(F.sum("capacity")).alias("capacity"),
        _dec(F.sum("occupied")).alias("occupied"),
        _dec(F.sum("covid_icu")).alias("covid_icu"),
    )
    cap = F.col("capacity").cast("double")
    valid = F.col("capacity").isNotNull() & (F.col("capacity") != 0)
    return agg.select("region", "snapshot_date", "n_hospitals", "capacity", "occupied", "covid_icu",
                      F.when(valid, F.col("occupied").cast("double") / cap).alias("occupancy"),
                      F.when(valid, F.col("covid_icu").cast("double") / cap).alias("covid_share"))


def hospital_reporting_gaps(measures: DataFrame) -> DataFrame:
    """Calendar days between a hospital's first and last report with no record.

    The days missing inside [first, last] are exactly those between two
    consecutive reported days, so each gap is expanded from the previous
    reported day (``lag``) without a second pass over the records.  A
    hospital's window holds its distinct report days, bounded by the
    calendar span, not by data volume.
    """
    days = measures.where(F.col("snapshot_date").isNotNull()).select(
        "table_name", "hospital", "snapshot_date").distinct()
    w = Window.partitionBy("table_name", "hospital").orderBy("snapshot_date")
    steps = days.select("table_name", "hospital", "snapshot_date",
                        F.lag("snapshot_date").over(w).alias("previous"))
    gaps = steps.where(F.datediff("snapshot_date", "previous") > 1)
    return gaps.select("table_name", "hospital", F.explode(F.sequence(
        F.date_add("previous", 1), F.date_sub("snapshot_date", 1))).alias("missing_date"))


def icu_capacity_changes(records: DataFrame) -> DataFrame:
    """Each change of a hospital's non-null adult ICU capacity from one snapshot to the next.

    Per (table_name, hospital, snapshot_date) the latest file's capacity is
    taken with ``max_by`` (greatest arrived_at, then key, then row), one
    aggregation over one pass of the records.  The window per hospital then
    holds one row per report day, bounded by the calendar span.
    """
    measured = icu_measures_full(records)
    latest = measured.groupBy("table_name", "hospital", "snapshot_date").agg(
        F.max_by("capacity", F.struct("arrived_at", "key", "row_no")).alias("capacity"))
    known = latest.where(F.col("capacity").isNotNull())
    w = Window.partitionBy("table_name", "hospital").orderBy("snapshot_date")
    prev = known.select("*", F.lag("capacity").over(w).alias("previous"),
                        F.lag("snapshot_date").over(w).alias("previous_date"))
    changed = prev.where(F.col("previous").isNotNull() & (F.col("previous") != F.col("capacity")))
    return changed.select("table_name", "hospital", "snapshot_date", "previous_date", "previous", "capacity",
                          _dec(F.col("capacity") - F.col("previous")).alias("delta"))


def capacity_latest_snapshot(measures_full: DataFrame, excluded_keys: DataFrame | None = None) -> DataFrame:
    """Most recent adult ICU figures per (table_name, hospital)."""
    frame = measures_full
    if excluded_keys is not None:
        frame = frame.join(excluded_keys.select("key").distinct(), "key", "left_anti")
    payload = F.struct("snapshot_date", "key", "capacity", "availability", "occupied", "available")
    agg = frame.groupBy("table_name", "hospital").agg(
        F.max_by(payload, F.struct("snapshot_date", "arrived_at", "key")).alias("p"))
    return agg.select("table_name", "hospital", F.col("p.snapshot_date").alias("as_of"), "p.key", "p.capacity",
                      "p.availability", "p.occupied", "p.available")


# ---------------------------------------------------------------------------
# CSV reports
# ---------------------------------------------------------------------------

def csv_type(key: Column) -> Column:
    return F.when(key.contains("emr"), "emr").otherwise("hhs2")


def capacity_csv_ingest(csv_files: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """File each report by type, UTC arrival day and name; the latest arrival wins per name."""
    files = csv_files
    if duplicates is not None:
        files = files.join(duplicates, ["key", "arrived_at", "md5"], "left_anti")
    keyed = files.select(csv_type(F.col("key")).alias("type"), utc_date(F.col("arrived_at")).alias("day"),
                         base_name(F.col("key")).alias("name"), "key", "arrived_at", "content")
    # max_by combines map-side, so a name reused by many files never gathers in one task.
    latest = keyed.groupBy("type", "day", "name").agg(
        F.max_by(F.struct("key", "arrived_at", "content"), F.struct("arrived_at", "content")).alias("_f"))
    return latest.select("type", "day", "name", "_f.key", "_f.arrived_at", "_f.content")


def capacity_csv_rows(filed: DataFrame) -> DataFrame:
    return csv_reports.report_rows(filed).select("type", "day", "name", "line_no", "values", "names")


def hhs_icu_daily(rows: DataFrame) -> DataFrame:
    """Daily ICU beds, beds used and COVID ICU patients per hospital from the CSV reports."""
    v = F.col("values")
    day = F.try_to_date(F.element_at(v, F.lit("collection_date")), "yyyy-MM-dd")
    picked = rows.select(
        "type", day.alias("collection_date"),
        F.element_at(v, F.lit("hospital_name")).alias("hospital_name"),
        to_integer(F.element_at(v, F.lit("icu_beds"))).alias("icu_beds"),
        to_integer(F.element_at(v, F.lit("icu_beds_used"))).alias("icu_beds_used"),
        to_integer(F.element_at(v, F.lit("covid_icu_patients"))).alias("covid_icu_patients"),
    ).where(F.col("collection_date").isNotNull())
    return picked.groupBy("type", "collection_date", "hospital_name").agg(
        F.sum("icu_beds").alias("icu_beds"), F.sum("icu_beds_used").alias("icu_beds_used"),
        F.sum("covid_icu_patients").alias("covid_icu_patients"), F.count(F.lit(1)).alias("n_reports"))


def workbook_table_rows(workbooks: DataFrame) -> DataFrame:
    """Sheet rows of dated, routed and readable workbooks as rows of their catalog tables.

    ``row_no`` 1 is a sheet's header.  The file name ends in a hash of key and
    arrival, so no workbook replaces another.
    """
    dated = snapshot_date(workbooks.select("key", "arrived_at", "content")).where("status = 'OK'")
    return sheet_table_rows(wb.sheet_rows(dated))


def sheet_table_rows(sheet_rows: DataFrame) -> DataFrame:
    """The same for sheet rows that were read before."""
    feed, prefix = route(F.col("key"))
    values = F.map_from_arrays("names", F.transform("names", lambda _, i: F.coalesce(F.get("cells", i), F.lit(""))))
    file = F.concat(F.regexp_replace(base_name(F.col("key")), r"[^A-Za-z0-9._ -]", "_"), F.lit("-"),
                    F.substring(F.md5(F.concat_ws("|", "key", "arrived_at")), 1, 12))
    rows = snapshot_date(sheet_rows.where("error is null and header is not null")).withColumn("names", _unique_header(F.col("header")))
    return rows.where(feed.isNotNull() & (F.col("status") == "OK")).select(
        feed.alias("feed"), F.concat(prefix, table_suffix(F.col("sheet"))).alias("table_name"), "sheet", "year", "month", "day",
        file.alias("file"), "key", "row_no", "names", values.alias("values"))


def report_table_rows(csv_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of filed CSV reports as rows of their catalog tables, with a header row for each file.

    ``keys`` gives the ``key`` of each file (type, day, name).
    """
    rows = csv_rows.join(keys, ["type", "day", "name"]).select(
        F.lit("hhs").alias("feed"), F.concat(F.lit("hhs_"), F.col("type")).alias("table_name"), F.col("type").alias("sheet"),
        F.year("day").alias("year"), F.month("day").alias("month"), F.dayofmonth("day").alias("day"),
        F.col("name").alias("file"), "key", (F.col("line_no") + 1).alias("row_no"), "names", "values")
    file = [c for c in rows.columns if c not in ("row_no", "names", "values")]
    heads = rows.groupBy(*file).agg(F.lit(1).alias("row_no"), F.min("names").alias("names"))
    return rows.unionByName(heads, allowMissingColumns=True)


def table_discovery(table_rows: DataFrame) -> DataFrame:
    """One row per (table, column) ever seen: inferred type, first file date, file count, position.

    ``table_rows`` are rows of catalog tables; header rows carry no values.
    Cells are reduced per (table, column, file) first, then per (table,
    column); both aggregations combine map-side.
    """
    rows = table_rows.select("table_name", F.struct("key", "year", "month", "day").alias("file"),
                             F.make_date("year", "month", "day").alias("file_date"),
                             F.transform("names", lambda n, i: F.struct(
                                 n.alias("name"), i.alias("pos"), F.when(F.col("row_no") > 1, F.element_at("values", n)).alias("value"))).alias("cells"))
    cells = rows.select("table_name", "file", "file_date", F.inline("cells").alias("column_name", "pos", "value"))
    value = F.trim("value")
    non_empty = F.coalesce(value != "", F.lit(False))
    numeric = F.coalesce(value.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), F.lit(False))
    per_file = cells.groupBy("table_name", "column_name", "file").agg(
        F.min("file_date").alias("file_date"), F.min("pos").alias("pos"),
        F.bool_and(~non_empty | numeric).alias("all_numeric"),
        F.bool_or(non_empty).alias("any_value"))
    agg = per_file.groupBy("table_name", "column_name").agg(
        F.min("file_date").alias("first_seen"),
        F.count(F.lit(1)).alias("n_files"),
        F.bool_and("all_numeric").alias("all_numeric"),
        F.bool_or("any_value").alias("any_value"),
        F.min_by("pos", F.struct("file_date", "file")).alias("pos"),
    )
    return agg.select("table_name", "column_name",
                      F.when(F.col("all_numeric") & F.col("any_value"), "double").otherwise("string").alias("data_type"),
                      "first_seen", "n_files", (F.col("pos") + 1).cast("int").alias("position"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views).
# ---------------------------------------------------------------------------

FEED_ROUTE_SQL = """
SELECT key, split_part(key, '/', -1) AS file_name,
       CASE WHEN starts_with(key, 'juvare/cdph_idph/') THEN 'cdph_idph'
            WHEN starts_with(key, 'juvare/daily_havbed/') THEN 'daily_havbed' ELSE 'hhs' END AS feed,
       CASE WHEN starts_with(key, 'juvare/cdph_idph/') THEN 'daily_cpdh_idph_'
            WHEN starts_with(key, 'juvare/daily_havbed/') THEN 'daily_have_bed_' ELSE 'hhs_' END AS table_prefix
FROM (SELECT key FROM workbooks UNION ALL SELECT key FROM feed_csv_files)
WHERE starts_with(key, 'juvare/cdph_idph/') OR starts_with(key, 'juvare/daily_havbed/') OR starts_with(key, 'hhs/')
"""

SNAPSHOT_DATE_SQL = """
WITH t AS (SELECT key, split_part(split_part(key, '/', -1), ' ', 1) AS token FROM workbooks),
p AS (SELECT key, token,
             CASE WHEN regexp_full_match(token, '\\d{4}-\\d{1,2}-\\d{1,2}')
                  THEN TRY(make_date(split_part(token, '-', 1)::INT, split_part(token, '-', 2)::INT,
                                     split_part(token, '-', 3)::INT)) END AS d
      FROM t)
SELECT key, token, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, d AS snapshot_date,
       CASE WHEN d IS NULL THEN 'QUARANTINED' ELSE 'OK' END AS status
FROM p
"""

# A CSV report is a duplicate when its hash is claimed in the capacity scope by an owner whose latest
# status is COMPLETED; the rest are filed, latest arrival winning per type, day and name.
CAPACITY_CSV_INGEST_SQL = """
WITH owners AS (SELECT message_id, arg_max(status, seq) AS latest FROM status_events GROUP BY message_id),
completed_hashes AS (
    SELECT DISTINCT r.md5 FROM hash_registry AS r JOIN owners AS o ON o.message_id = r.owner_id
    WHERE r.scope = 'capacity' AND o.latest = 'COMPLETED'
),
files AS (
    SELECT CASE WHEN contains(key, 'emr') THEN 'emr' ELSE 'hhs2' END AS type, CAST(arrived_at AS DATE) AS day,
           split_part(key, '/', -1) AS name, key, arrived_at, content
    FROM feed_csv_files WHERE md5(content) NOT IN (SELECT md5 FROM completed_hashes)
)
SELECT type, day, name, key, arrived_at, content FROM files
QUALIFY row_number() OVER (PARTITION BY type, day, name ORDER BY arrived_at DESC, content DESC) = 1
"""
