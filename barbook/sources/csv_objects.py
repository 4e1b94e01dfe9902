"""Raw CSV delivery objects: lines, fields bound by header name, typed bars
and a quarantine of rejected lines and objects.

Input is a table of objects ``(object_key, content)``: the ``bar_files``
table, or CSV files read whole from a folder tree (``read_csv_objects``).
Everything below is built from Spark SQL string and array functions, so the
parse runs inside the JVM: each object row is split into lines, every line is
tokenised with one regular expression and its fields are looked up by the
position of each column name in that object's own header. Objects are small
(at most a few thousand lines), so one object never strains a task.

Rules:

- Only objects whose key's first segment is a valid ``yyyy-MM-dd`` date are read.
- A leading byte-order mark is dropped; lines end in LF or CRLF; empty lines
  are ignored but keep their line number. Line 1 is the header.
- Fields are comma-separated; double quotes quote a field and ``""`` is a
  quote inside it; quotes never span lines.
- Fields that are empty, ``NA``, ``null``, ``NaN`` or ``n/a`` are missing.
- A line is rejected as ``field_count`` when its fields do not match the
  header's count or its quoting is broken, else as ``bad_value`` when a present
  price is not a plain decimal, TradedVolume not an integer, Date not a
  ``yyyy-MM-dd`` date or Time not ``H:mm``/``HH:mm``.
- An object whose header lacks a report column yields no rows and one
  ``missing_column`` quarantine entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.functions import folder_of, is_calendar_date, pad_time
from barbook.session import spread
from barbook.sources.bucket import relative_key
from barbook.sources.bars import BAR_TYPES, PRICE_COLUMNS, REPORT_COLUMNS

NULL_TOKENS = ["", "NA", "null", "NaN", "n/a"]

# One CSV field: a quoted field, or unquoted text without commas or quotes. The
# possessive repeats never step back, so a field may be of any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Each field with the comma before it; lines are tokenised with a comma in
# front, so no token is empty and a leading empty field is not skipped.
FIELD_TOKEN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^-?[0-9]+$"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"

# Column order of the delivered layout; other names found in headers follow it.
DELIVERED_COLUMNS = [
    "ISIN",
    "Mnemonic",
    "SecurityDesc",
    "SecurityType",
    "Currency",
    "SecurityID",
    "Date",
    "Time",
    "StartPrice",
    "MaxPrice",
    "MinPrice",
    "EndPrice",
    "TradedVolume",
    "NumberOfTrades",
]

BAR_SCHEMA = (
    "ISIN string, Mnemonic string, Date string, Time string, StartPrice double, "
    "EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint, source_key string"
)
BAR_SCHEMA_COLUMNS = [f.split(" ")[0] for f in BAR_SCHEMA.split(", ")]
QUARANTINE_SCHEMA = "object_key string, line_no bigint, reason string"


def read_csv_objects(spark: SparkSession, root: str, *folders: str) -> DataFrame:
    """CSV files under a folder tree as ``(object_key, content)``, one row per
    file, the key being the path below ``root``. With ``folders``, only those
    below ``root`` are listed and read."""
    tops = [f"{root.rstrip('/')}/{folder}" for folder in folders] or [root]
    files = spark.read.text(tops, wholetext=True, recursiveFileLookup=True)
    return files.select(
        relative_key(F.col("_metadata.file_path"), root).alias("object_key"), F.col("value").alias("content")
    )


def tokenise(line: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        ).otherwise(f),
    )


def dated_objects(objects: DataFrame) -> DataFrame:
    """Objects in dated folders, one row each: ``object_key``, ``lines`` (without
    BOM and line ends), ``header`` (the first of them) and ``header_fields``."""
    dated = spread(objects.where(is_calendar_date(folder_of("object_key"))), "object_key")
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    lines = F.transform(F.split(text, "\n", -1), lambda s: F.regexp_replace(s, "\r$", ""))
    return dated.select(
        "object_key", lines.alias("lines"), F.element_at(lines, 1).alias("header")
    ).withColumn("header_fields", tokenise(F.col("header")))


def object_lines(objects: DataFrame) -> DataFrame:
    """Lines of objects in dated folders: ``object_key``, ``header``,
    ``header_fields``, ``line_no`` (1-based, counting the header and empty
    lines) and ``line``. The header line itself is included with ``line_no`` 1."""
    return dated_objects(objects).select(
        "object_key",
        "header",
        "header_fields",
        F.posexplode("lines").alias("pos", "line"),
    ).select(
        "object_key",
        "header",
        "header_fields",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _field(name: str) -> Column:
    idx = F.array_position(F.col("header_fields"), name)
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))


def _has_columns(names: list[str]) -> Column:
    wanted = F.array(*[F.lit(n) for n in names])
    return F.size(F.array_except(wanted, F.col("header_fields"))) == 0


def _present(value: Column) -> Column:
    return F.when(~value.isin(*NULL_TOKENS), value)


def _valid(name: str, value: Column) -> Column:
    """True when a present value has its column's format (NULL counts as valid)."""
    if name in PRICE_COLUMNS:
        ok = value.rlike(DECIMAL_PATTERN) & value.try_cast("double").isNotNull()
    elif name == "TradedVolume":
        ok = value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    elif name == "Date":
        ok = is_calendar_date(value)
    elif name == "Time":
        ok = value.rlike(TIME_PATTERN)
    else:
        return F.lit(True)
    return value.isNull() | ok


def classify_lines(objects: DataFrame) -> DataFrame:
    """Data lines of objects that have every report column, each with its typed
    bar columns and ``reason`` (NULL for accepted lines).

    The nine raw values are projected once; validation and casting then read
    those columns, so no field lookup is repeated per check."""
    lines = object_lines(objects).where((F.col("line_no") > 1) & (F.col("line") != ""))
    lines = lines.where(_has_columns(REPORT_COLUMNS)).withColumn("fields", tokenise(F.col("line")))
    count_ok = F.col("line").rlike(WELL_FORMED_LINE) & (F.size("fields") == F.size("header_fields"))
    raw = lines.select(
        F.col("object_key").alias("source_key"),
        "line_no",
        count_ok.alias("_count_ok"),
        *[_present(_field(c)).alias(c) for c in REPORT_COLUMNS],
    )
    bad_value = F.lit(False)
    for c in REPORT_COLUMNS:
        bad_value = bad_value | ~_valid(c, F.col(c))
    reason = F.when(~F.col("_count_ok"), "field_count").when(bad_value, "bad_value")
    typed = []
    for c in REPORT_COLUMNS:
        v = pad_time(F.col(c)) if c == "Time" else F.col(c)
        typed.append(v.try_cast(BAR_TYPES[c]).alias(c) if BAR_TYPES[c] != "string" else v.alias(c))
    return raw.select(*typed, "source_key", "line_no", reason.alias("reason"))


def missing_column_objects(objects: DataFrame) -> DataFrame:
    """One quarantine row per dated object whose header lacks a report column."""
    return dated_objects(objects).where(~_has_columns(REPORT_COLUMNS)).select(
        "object_key", F.lit(1).cast("bigint").alias("line_no"), F.lit("missing_column").alias("reason")
    )


def accepted_bars(classified: DataFrame) -> DataFrame:
    """Typed bars of accepted lines, duplicates kept, keyed by their object."""
    return classified.where(F.col("reason").isNull()).select(*REPORT_COLUMNS, "source_key")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows of rejected lines."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.col("source_key").alias("object_key"), "line_no", "reason"
    )


def quarantine(objects: DataFrame, classified: DataFrame) -> DataFrame:
    """All quarantine rows: rejected lines plus objects missing a column."""
    return rejected_lines(classified).unionByName(missing_column_objects(objects))


def header_layouts(objects: DataFrame) -> DataFrame:
    """Distinct headers of dated objects, with object and non-empty line counts."""
    data = F.slice("lines", 2, F.size("lines"))
    per_object = dated_objects(objects).select("header", F.size(F.filter(data, lambda s: s != "")).alias("n_lines"))
    return per_object.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("n_lines").cast("bigint").alias("n_lines")
    )


def header_names(objects: DataFrame) -> list[str]:
    """All column names found in the headers of dated objects, the delivered
    layout's order first and other names after it in text order. Only the
    distinct names reach the driver."""
    names = (
        dated_objects(objects)
        .select(F.explode("header_fields").alias("name"))
        .where(F.col("name") != "")
        .distinct()
        .collect()
    )
    found = {r["name"] for r in names}
    ordered = [c for c in DELIVERED_COLUMNS if c in found]
    return ordered + sorted(found - set(ordered))


def union_by_name(objects: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every well-formed data line of dated objects as text bound by header
    name: one column per name (NULL where an object's header lacks it, empty
    fields kept as empty strings), plus ``object_key``. Duplicates are kept."""
    names = columns if columns is not None else header_names(objects)
    lines = object_lines(objects).where((F.col("line_no") > 1) & (F.col("line") != ""))
    lines = lines.withColumn("fields", tokenise(F.col("line"))).where(
        F.col("line").rlike(WELL_FORMED_LINE) & (F.size("fields") == F.size("header_fields"))
    )
    return lines.select(*[_field(n).alias(n) for n in names], "object_key")
