"""Streaming jobs over a landing folder of drop records.

Each job runs its stream with ``availableNow`` (all drop files not yet in the
checkpoint, then stop) and returns the stored result. Checkpoints and outputs
live in the table store, by default below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain import config
from coldchain.operators import clean, star
from coldchain.operators.skew import salted_join
from coldchain.plans.context import context
from coldchain.plans.reference_sql import PERISHABLE_LIST, RISK, SALES_CTE, WEATHER_CTE
from coldchain.sources.tables import read_table_if_present
from coldchain.sources.versions import VersionedStore
from coldchain.streaming import drops as d

# Keeps state on the executors' disks, so that the names of all files seen need no memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATE_LINES_SCHEMA = "file_name string, file_day date, lines long, late_lines long, max_days_late int"
EVENT_SCHEMA = "file string, data string"
LINE_TYPES = ("string", "int", "date", "string", "string", "string", "string", "bigint", "bigint",
              "bigint", "double", "double", "bigint", "string", "bigint", "double", "string")


def _drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stream of drop records, in a session of its own whose state lies on disk."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    return d.read_drop_stream(session, source_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folder_writer(paths_and_frames):
    """A ``foreachBatch`` function writing each output into ``<path>/batch=<id>``
    (overwrite), so a replayed micro-batch replaces its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, select in paths_and_frames:
                select(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = read_table_if_present(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop("batch")


def stream_inventory_drops(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Turn each landed chunk file into one JSON event ``{"file", "data"}``
    (file sink ``inventory_events``); a redelivered file adds no event."""
    ctx = context(spark, source_dir, store)
    out = ctx.path("stream/inventory_events")
    events = d.chunk_events(_drops(spark, source_dir))
    _run(events.writeStream.format("json").option("path", out)
         .option("checkpointLocation", ctx.path("stream/_checkpoints/inventory_events"))
         .trigger(availableNow=True).start())
    return spark.read.schema(EVENT_SCHEMA).json(out)


def parse_inventory_drops(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Stream landed chunk files into typed rows (``inventory_lines``) and
    invalid lines into ``inventory_quarantine``. Returns the parsed rows."""
    ctx = context(spark, source_dir, store)
    lines_path = ctx.path("stream/inventory_lines")
    quarantine_path = ctx.path("stream/inventory_quarantine")
    typed = d.parse_drops(_drops(spark, source_dir))
    writer = _batch_folder_writer([(lines_path, d.valid_rows), (quarantine_path, d.quarantined_rows)])
    _run(typed.writeStream.foreachBatch(writer)
         .option("checkpointLocation", ctx.path("stream/_checkpoints/inventory_lines"))
         .trigger(availableNow=True).start())
    return _read_batches(spark, lines_path, ", ".join(
        f"{c} {t}" for c, t in zip(d.LINE_COLUMNS, LINE_TYPES)))


def quarantine(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The quarantined lines written by ``parse_inventory_drops``."""
    ctx = context(spark, source_dir, store)
    return _read_batches(spark, ctx.path("stream/inventory_quarantine"), d.QUARANTINE_SCHEMA)


def stream_units_by_store_day(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Running lines and units sold per day and store over the valid streamed
    lines. The streaming aggregate keeps the totals in its state; each
    micro-batch rewrites the ``units_by_store_day`` table with the updated
    totals, and a restart resumes from the checkpointed state."""
    ctx = context(spark, source_dir, store)
    out = ctx.path("stream/units_by_store_day")
    valid = d.valid_rows(d.parse_drops(_drops(spark, source_dir)))
    totals = valid.groupBy("date", "store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", ctx.path("stream/_checkpoints/units_by_store_day"))
         .trigger(availableNow=True).start())
    df = read_table_if_present(spark, out)
    return df if df is not None else spark.createDataFrame(
        [], "date date, store_id string, lines bigint, units_sold bigint")


def stream_late_lines(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Per landed chunk file, the streamed lines dated before the file's own day.

    Each micro-batch adds the files that the table ``stream/late_lines`` doesn't hold yet, so
    neither another delivery nor a replayed batch counts twice. The stream itself keeps no state."""
    ctx = context(spark, source_dir, store)
    counts = VersionedStore(spark, ctx.path("stream/late_lines"))

    def add(batch: DataFrame, batch_id: int) -> None:
        files = d.first_deliveries(batch)
        if counts.tables():
            files = files.join(counts.read("files").select("file_name"), "file_name", "left_anti")
        found = d.late_lines(files)
        if not found.isEmpty():
            counts.merge(found.select("file_name"), {"files": found})

    _run(_drops(spark, source_dir).writeStream.foreachBatch(add)
         .option("checkpointLocation", ctx.path("stream/_checkpoints/late_lines"))
         .trigger(availableNow=True).start())
    return counts.read("files") if counts.tables() else spark.createDataFrame([], LATE_LINES_SCHEMA)


ALERT_COLUMNS = ("file_name", "line_number", "product_id", "category", "date_received",
                 "stock_quantity", "units_sold", "weather_temp", "weather_humidity",
                 "predicted_waste_risk")


def stream_fact_alerts(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Join streamed perishable inventory lines to the alerting receipts
    (perishable sales with filled weather, stock under 50 and High risk) as
    they land, storing each micro-batch's alerts in ``stream/alerts``.

    Each micro-batch is joined as a table of its own, with hot products salted."""
    ctx = context(spark, source_dir, store)
    out = ctx.path("stream/alerts")
    lines = d.valid_rows(d.parse_drops(_drops(spark, source_dir)))
    lines = clean.filter_perishables(lines, "category").select(
        "file_name", "line_number", "product_id", "units_sold")
    sales = clean.perishable_sales(ctx.sales())
    receipts = star.low_stock_alerts(star.sales_with_weather(sales, clean.clean_weather(ctx.weather())))

    def alerts(batch: DataFrame) -> DataFrame:
        return salted_join(batch, receipts, "product_id").select(*ALERT_COLUMNS)

    _run(lines.writeStream.foreachBatch(_batch_folder_writer([(out, alerts)]))
         .option("checkpointLocation", ctx.path("stream/_checkpoints/alerts"))
         .trigger(availableNow=True).start())
    return _read_batches(spark, out, "file_name string, line_number int, product_id string, category string, "
                                     "date_received date, stock_quantity bigint, units_sold bigint, "
                                     "weather_temp double, weather_humidity double, predicted_waste_risk string")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over the raw feeds) stating what each job returns.

def _line_sql() -> str:
    field = {col: f"fields[{i}]" for i, col in enumerate(config.CHUNK_COLUMNS, 1)}
    checks = [f"len(fields) = {len(field)}",
              f"regexp_matches({field['date']}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')",
              f"TRY_CAST({field['date']} AS DATE) IS NOT NULL"]
    for col in config.CHUNK_INTEGER_COLUMNS:
        checks.append(f"({field[col]} = '' OR regexp_matches({field[col]}, '^[+-]?[0-9]+$') "
                      f"AND TRY_CAST({field[col]} AS BIGINT) IS NOT NULL)")
    for col in config.CHUNK_DECIMAL_COLUMNS:
        checks.append(f"({field[col]} = '' OR TRY_CAST({field[col]} AS DOUBLE) IS NOT NULL)")

    def typed(col):
        if col == "date":
            return f"TRY_CAST({field[col]} AS DATE)"
        if col in config.CHUNK_INTEGER_COLUMNS:
            return f"TRY_CAST(NULLIF({field[col]}, '') AS BIGINT)"
        if col in config.CHUNK_DECIMAL_COLUMNS:
            return f"TRY_CAST(NULLIF({field[col]}, '') AS DOUBLE)"
        return field[col]

    cols = ",\n       ".join(f"{typed(c)} AS {c}" for c in config.CHUNK_COLUMNS)
    return f"""
files AS (
  SELECT file_name, any_value(body) AS body FROM inventory_drops GROUP BY file_name),
raw_lines AS (
  SELECT file_name, unnest(string_split(body, chr(10))) AS raw,
         unnest(generate_series(1, len(string_split(body, chr(10))))) AS line_number
  FROM files),
split_lines AS (
  SELECT file_name, line_number::INT AS line_number,
         string_split(regexp_replace(raw, '\\r$', ''), ',') AS fields
  FROM raw_lines WHERE line_number > 1 AND regexp_replace(raw, '\\r$', '') <> ''),
parsed AS (
  SELECT file_name, line_number,
       {cols}
  FROM split_lines
  WHERE {' AND '.join(f'coalesce({c}, false)' for c in checks)})"""


PARSED_LINES_CTE = _line_sql()

PARSED_LINES_SQL = "WITH " + PARSED_LINES_CTE + "\nSELECT * FROM parsed"

CHUNK_EVENTS_SQL = """
SELECT file_name AS file, any_value(body) AS data FROM inventory_drops
WHERE starts_with(file_name, 'inventory_chunk_') GROUP BY file_name"""

UNITS_BY_STORE_DAY_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT date, store_id, count(*) AS lines, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM parsed GROUP BY date, store_id"""

LATE_LINES_SQL = "WITH " + PARSED_LINES_CTE + """,
days AS (SELECT DISTINCT file_name, TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1) AS DATE) AS file_day
         FROM inventory_drops)
SELECT file_name, file_day, count(date) AS lines, count(*) FILTER (WHERE date < file_day) AS late_lines,
       max(file_day - date) FILTER (WHERE date < file_day)::INT AS max_days_late
FROM days LEFT JOIN parsed USING (file_name) GROUP BY ALL"""

STREAM_ALERTS_SQL = "WITH " + ",".join([SALES_CTE, WEATHER_CTE, PARSED_LINES_CTE]) + f""",
receipts AS (
  SELECT s.product_id, s.category, s.date_received, s.stock_quantity,
         w.meantemp AS weather_temp, w.humidity AS weather_humidity,
         {RISK.format(t='w.meantemp', h='w.humidity')} AS predicted_waste_risk
  FROM sales s LEFT JOIN weather w ON w.date = s.date_received)
SELECT p.file_name, p.line_number, r.product_id, r.category, r.date_received, r.stock_quantity,
       p.units_sold, r.weather_temp, r.weather_humidity, r.predicted_waste_risk
FROM parsed p JOIN receipts r ON p.product_id = r.product_id
WHERE p.category IN {PERISHABLE_LIST}
  AND r.stock_quantity < 50 AND r.predicted_waste_risk = 'High'"""
