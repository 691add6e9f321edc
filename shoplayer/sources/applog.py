"""The app click log: strict JSON parsing with quarantine, and event time.

A line is clean only when the whole line is exactly one JSON object.  Spark's
JSON reader stops after the first value and ignores what follows, so each
line is parsed inside a two-element array whose second element is an
end marker with the line's hash, which no line can hold itself: trailing text, a second value, a byte-order mark or a non-object
top level then makes the array invalid or changes its shape.  This stays one
JVM-side parse per line.  All leaf fields are read as text, so a clean object
is never rejected for a field's JSON type; numbers are converted afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplayer.functions.timefmt import local_date, usable_millis
from shoplayer.session import SHOP_ZONE, spread

END_MARK = "__end_of_line__"

_S = T.StringType()
COMMON = T.StructType([T.StructField(n, _S) for n in
                       ["ar", "ba", "ch", "is_new", "md", "mid", "os", "sid", "uid", "vc"]])
PAGE = T.StructType([T.StructField(n, _S) for n in
                     ["page_id", "last_page_id", "item", "item_type", "during_time"]])
TEXT_MAP = T.MapType(_S, _S)
MAP_LIST = T.ArrayType(TEXT_MAP)
# start, err, displays and actions are kept as raw JSON text: most jobs only test
# their presence, and a clean object is never rejected for their JSON type.
RAW_PARTS = ["start", "err", "displays", "actions"]
RECORD = T.StructType([
    T.StructField("common", COMMON), T.StructField("page", PAGE),
    *[T.StructField(n, _S) for n in RAW_PARTS],
    T.StructField("ts", _S), T.StructField(END_MARK, _S)])

# Strict RFC 8259 reading: no single quotes, NaN/Infinity, comments or leading zeros.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "allowComments": "false", "allowNumericLeadingZeros": "false",
                "allowUnquotedFieldNames": "false", "allowUnquotedControlChars": "false",
                "allowBackslashEscapingAnyCharacter": "false"}

SECONDS_LIMIT = 10_000_000_000


def integer_text(c: Column) -> Column:
    """A JSON integer or a string holding one, as BIGINT; anything else gives null."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def part_list(rec: Column, name: str) -> Column:
    """``displays`` or ``actions`` of a record as an array of text maps (null when not an array)."""
    return F.from_json(rec[name], MAP_LIST)


def full_record(rec: Column) -> Column:
    """A parsed record with its raw parts expanded: maps for start and err, lists of maps for the arrays."""
    return F.struct(rec["common"].alias("common"), rec["page"].alias("page"),
                    F.from_json(rec["start"], TEXT_MAP).alias("start"), F.from_json(rec["err"], TEXT_MAP).alias("err"),
                    part_list(rec, "displays").alias("displays"), part_list(rec, "actions").alias("actions"),
                    rec["ts"].alias("ts"))


def to_millis(v: Column) -> Column:
    """Epoch value in millis; values below 10^10 are seconds, and one outside the calendar gives null."""
    return usable_millis(F.when(v < F.lit(SECONDS_LIMIT), F.try_multiply(v, F.lit(1000))).otherwise(v))


def parse_records(app_log: DataFrame, zone: str = SHOP_ZONE, with_rid: bool = True) -> DataFrame:
    """Parse each non-null line; keeps the raw columns and adds ``is_dirty`` and record fields.

    Added columns: ``rid`` (a row identity assigned at the scan, used only to
    pick one of several identical rows), ``is_dirty``, ``rec`` (the parsed
    record, null when dirty), ``ts_int`` (top-level ts as an integer, no unit
    conversion), ``event_ms`` (ts in millis), ``mid`` and ``day`` (the event's
    calendar day in ``zone``).  Streams pass ``with_rid=False``.
    """
    lines = app_log.where(F.col("line").isNotNull())
    if not lines.isStreaming:
        lines = spread(lines)
    if with_rid:
        lines = lines.withColumn("rid", F.monotonically_increasing_id())
    mark = F.xxhash64("line").cast("string")
    wrapped = F.concat(F.lit("["), F.col("line"), F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]'))
    arr = F.from_json(wrapped, T.ArrayType(RECORD), JSON_OPTIONS)
    parsed = lines.withColumn("_arr", arr)
    clean = (F.col("_arr").isNotNull() & (F.size("_arr") == 2) & F.col("_arr")[0].isNotNull()
             & (F.col("_arr")[1][END_MARK] == mark))
    out = (parsed.withColumn("is_dirty", ~F.coalesce(clean, F.lit(False)))
           .withColumn("rec", F.when(~F.col("is_dirty"), F.col("_arr")[0]))
           .drop("_arr"))
    out = out.withColumn("ts_int", integer_text(F.col("rec.ts")))
    out = out.withColumn("event_ms", to_millis(F.col("ts_int")))
    return (out.withColumn("mid", F.col("rec.common.mid"))
            .withColumn("day", local_date(F.col("event_ms"), zone)))


def parse_with_quarantine(app_log: DataFrame, strict: bool = False) -> DataFrame:
    """Split lines into parsed rows and dirty rows kept verbatim.

    Returns ``file_name, line, is_dirty, mid, ts`` per non-null line.  In
    strict mode a dirty line fails the job: the check runs on the executors
    with ``raise_error``, so nothing is collected.
    """
    parsed = parse_records(app_log)
    out = parsed.select("file_name", "line", "is_dirty", "mid", F.col("ts_int").alias("ts"))
    if strict:
        out = out.withColumn("is_dirty", F.when(F.col("is_dirty"), F.raise_error(
            F.concat(F.lit("dirty log line in "), F.col("file_name")))).otherwise(F.col("is_dirty"))
            .cast("boolean"))
    return out


def quarantine(parsed: DataFrame) -> DataFrame:
    """Dirty lines, verbatim, with their file."""
    return parsed.where(F.col("is_dirty")).select("file_name", "received_at", "line")


def clean_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_dirty"))


def timed_records(parsed: DataFrame, need_mid: bool = False) -> DataFrame:
    """Clean records that carry an event time (and a device, if asked)."""
    cond = ~F.col("is_dirty") & F.col("event_ms").isNotNull()
    if need_mid:
        cond = cond & F.col("mid").isNotNull()
    return parsed.where(cond)


def page_views(parsed: DataFrame) -> DataFrame:
    """Timed records of a device with a page and without a start."""
    return timed_records(parsed, need_mid=True).where(
        F.col("rec.page").isNotNull() & F.col("rec.start").isNull())


def with_event_time(parsed: DataFrame, delay: str | None = None) -> DataFrame:
    """Event time of clean records, falling back to the receive time.

    Adds ``event_time`` (TIMESTAMP) and ``from_fallback``.  With a ``delay``
    (for example ``"0 seconds"`` for summaries or ``"3 seconds"`` for the change
    log) the column is also declared as the watermark of a stream.
    """
    rows = clean_records(parsed).withColumn(
        "from_fallback", F.col("event_ms").isNull()).withColumn(
        "event_time", F.coalesce(F.timestamp_millis(F.col("event_ms")), F.col("received_at").cast("timestamp")))
    return rows.withWatermark("event_time", delay) if delay is not None else rows
