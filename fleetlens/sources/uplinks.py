"""Uplink log ingest: read log lines, parse each JSON frame, validate it and
project it into the 34 typed reading columns.

The whole pipeline is a chain of built-in column expressions over a
DataFrame of lines, so it runs within one stage, with no
shuffle and no Python per row:

1. ``is_blank`` sets empty and white-space lines aside (counted, not parsed).
2. ``try_parse_json`` turns each remaining line into a VARIANT once; every
   later step reads paths of that value. VARIANT tells an absent key
   (SQL NULL) from a JSON ``null`` (a variant null), which the validation
   rules depend on; ``from_json`` cannot.
3. ``reject_reason`` names the first structural check a frame fails.
4. Each column is read with ``try_variant_get``; a leaf that is present and
   non-null but does not convert to the column type quarantines the frame
   (``refused_column``), one frame alone.

Each step is its own projection, so every path is read once per frame and
each generated stage stays small enough to compile.

The result of ``classify_uplinks`` carries every line with its outcome;
``accepted``, ``rejects`` and ``quarantine`` cut it into stored rows and the
two side outputs, and ``ingest_counts`` summarises it in one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import is_blank, utc_date
from fleetlens.functions.text import parse_json_line
from fleetlens.schema import PARTITION_COLUMN, READING_COLUMNS

# Where each reading column comes from in a frame: (column, variant path,
# column type). `time`, `raw_data` and `raw_object` are handled on their own.
FRAME_PATHS: list[tuple[str, str, str]] = [
    ("application_name", "$.applicationName", "string"),
    ("device_name", "$.deviceName", "string"),
    ("dev_eui", "$.devEUI", "string"),
    ("dev_latitude", "$._devLocation.latitude", "double"),
    ("dev_longitude", "$._devLocation.longitude", "double"),
    ("dev_altitude", "$._devLocation.altitude", "double"),
    ("dev_place", "$._devLocation.place", "string"),
    ("gateway_id", "$.rxInfo[0].gatewayID", "string"),
    ("gateway_latitude", "$.rxInfo[0].location.latitude", "double"),
    ("gateway_longitude", "$.rxInfo[0].location.longitude", "double"),
    ("gateway_altitude", "$.rxInfo[0].location.altitude", "double"),
    ("rssi", "$.rxInfo[0].rssi", "int"),
    ("lora_snr", "$.rxInfo[0].loRaSNR", "double"),
    ("frequency", "$.txInfo.frequency", "bigint"),
    ("data_rate", "$.txInfo.dr", "int"),
    ("adr", "$.adr", "boolean"),
    ("frame_counter", "$.fCnt", "int"),
    ("f_port", "$.fPort", "int"),
    ("temperature", "$.object.temperature", "double"),
    ("humidity", "$.object.humidity", "double"),
    ("dewpoint", "$.object.dewpoint", "double"),
    ("vdd", "$.object.vdd", "int"),
    ("acc_motion", "$.object.accMotion", "int"),
    ("digital", "$.object.digital", "int"),
    ("waterleak", "$.object.waterleak", "int"),
    ("pulse_abs", "$.object.pulseAbs", "int"),
    ("x", "$.object.x", "int"),
    ("y", "$.object.y", "int"),
    ("z", "$.object.z", "int"),
    ("redundancy", "$._redundancy", "int"),
    ("topic", "$._topic", "string"),
    ("raw_data", "$.data", "string"),
]

STORED, REJECTED, QUARANTINED, BLANK = "stored", "rejected", "quarantined", "blank"
NO_TIME = "no time"

# Sections that may be absent but, when present, must be JSON objects.
OBJECT_SECTIONS = ["_devLocation", "txInfo", "object"]

# Integers are read through a decimal wide enough for any column value, so
# fractions round half away from zero instead of being cut off.
_NUMERIC_READ = "decimal(38,9)"

def _leaf(v: Column, path: str) -> Column:
    """The value at ``path``: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def _present(leaf: Column) -> Column:
    """Present with a non-null JSON value."""
    return leaf.isNotNull() & ~F.is_variant_null(leaf)


def _text(leaf: Column) -> Column:
    return F.try_variant_get(leaf, "$", "string")


def _number(leaf: Column) -> Column:
    return F.try_variant_get(leaf, "$", "double")


def _is_boolean(leaf: Column) -> Column:
    """A JSON boolean (a number or text never reads as both 'true' and a number)."""
    return _text(leaf).isin("true", "false") & _number(leaf).isNotNull()


def _is_object(leaf: Column) -> Column:
    return F.try_variant_get(leaf, "$", "map<string,variant>").isNotNull()


def _is_container(leaf: Column) -> Column:
    """An object or a list; only text starting with a bracket is examined."""
    t = _text(leaf)
    maybe = t.startswith("{") | t.startswith("[")
    return F.when(maybe, _is_object(leaf) |
                  F.try_variant_get(leaf, "$", "array<variant>").isNotNull()).otherwise(F.lit(False))


def read_uplink_log(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines of line-delimited log files as (line_id, source_file, line).

    A missing path fails the read. ``line_id`` is unique across the read
    and increases within each file in line order.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.option("lineSep", "\n").text(paths)
    return (df.select(F.monotonically_increasing_id().alias("line_id"),
                      F.col("_metadata.file_path").alias("source_file"),
                      F.col("value").alias("line")))


def line_counts(lines: DataFrame) -> DataFrame:
    """Lines, blank lines and lines to parse per source file."""
    blank = is_blank("line")
    return (lines.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("total_lines"), F.count_if(blank).alias("blank_lines"))
            .withColumn("parse_lines", F.col("total_lines") - F.col("blank_lines")))


# Sub-documents read once per frame; leaf paths below them are read from
# the sub-document instead of from the root.
SECTIONS = {
    "_devLocation": "$._devLocation",
    "txInfo": "$.txInfo",
    "object": "$.object",
    "rxInfo": "$.rxInfo",
    "rx0": "$.rxInfo[0]",
    "location": "$.rxInfo[0].location",
}
_SECTION_OF_PATH = [("$.rxInfo[0].location.", "location"), ("$.rxInfo[0].", "rx0"),
                    ("$._devLocation.", "_devLocation"), ("$.txInfo.", "txInfo"),
                    ("$.object.", "object")]


# A date and a time of day; a number as JSON writes it.
FULL_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def _relative(path: str) -> tuple[str | None, str]:
    for prefix, section in _SECTION_OF_PATH:
        if path.startswith(prefix):
            return section, "$." + path[len(prefix):]
    return None, path


def _leaf_col(name: str) -> Column:
    return F.col(f"_l_{name}")


def _date_usable(date: Column) -> Column:
    """``_date`` decides the time when present, not null and not empty text."""
    return _present(date) & ~F.coalesce(_text(date) == "", F.lit(False))


def _reject_reason(line: Column) -> Column:
    """The first structural check a parsed frame fails, or NULL when it passes.

    Absent sections are fine; a section present but null or of the wrong
    shape rejects the line, as does a frame whose only time source is a
    null ``_timestamp``.
    """
    def bad_object(name):
        leaf = _leaf_col(name)
        if name == "object":
            shape = F.col("_object_ok")
        else:
            # A field found inside proves an object; the costly shape test
            # only runs for sections where no known field was found.
            found = None
            for field, path, _ in FRAME_PATHS:
                if _relative(path)[0] == name:
                    c = _leaf_col(field).isNotNull()
                    found = c if found is None else found | c
            if name == "rx0":
                found = found | _leaf_col("location").isNotNull()
            shape = F.when(found, F.lit(True)).otherwise(_is_object(leaf))
        return leaf.isNotNull() & (F.is_variant_null(leaf) | ~shape)

    rx, rx0 = _leaf_col("rxInfo"), _leaf_col("rx0")
    ts = _leaf_col("_timestamp")
    checks: list[tuple[Column, str]] = [
        (F.col("_v").isNull(), "invalid json"),
        (~line.rlike(r"^\s*\{"), "root is not an object"),
    ]
    for name in OBJECT_SECTIONS:
        checks.append((bad_object(name), f"{name} is null or not an object"))
    checks += [
        (rx.isNotNull() & F.is_variant_null(rx), "rxInfo is null"),
        (rx.isNotNull() & rx0.isNull() & F.try_variant_get(rx, "$", "array<variant>").isNull(),
         "rxInfo is not a list"),
        (rx.isNotNull() & rx0.isNull(), "rxInfo is empty"),
        (bad_object("rx0"), "rxInfo[0] is null or not an object"),
        (bad_object("location"), "rxInfo[0].location is null or not an object"),
        (~F.col("_date_usable") & ts.isNotNull() & F.is_variant_null(ts), "_timestamp is null"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _event_time() -> tuple[Column, Column]:
    """(time, refused) for a frame.

    ``_date`` when usable, parsed as ISO-8601 (``Z`` or an offset, converted
    to UTC); else ``_timestamp`` as epoch milliseconds; else epoch zero.
    ``refused`` is true when the chosen source does not give a time.
    """
    date, ts = _leaf_col("_date"), _leaf_col("_timestamp")
    written = F.try_variant_get(date, "$", "string")
    from_date = F.when(written.rlike(FULL_TIME), F.try_to_timestamp(written))
    ms = F.try_variant_get(ts, "$", _NUMERIC_READ)
    from_ms = F.timestamp_micros(F.round(ms * F.lit(1000), 0).try_cast("bigint"))
    use_date = F.col("_date_usable")
    time = (F.when(use_date, from_date)
            .when(_present(ts), from_ms)
            .otherwise(F.timestamp_micros(F.lit(0))))
    refused = (F.when(use_date, from_date.isNull())
               .when(_present(ts), from_ms.isNull() | _is_boolean(ts))
               .otherwise(F.lit(False)))
    return time, refused


def _typed(leaf: Column, type_: str) -> tuple[Column, Column]:
    """(value, bad) of one leaf read as a column type: the converted value,
    NULL when it does not convert, and whether its JSON type is refused.

    Integers round half away from zero; a boolean is refused by a numeric
    column, a number by the boolean column, and an object or list by any
    column. Numbers and booleans given to a text column are kept as text.
    Each leaf is read once; the type checks only run for values that could
    be a boolean (0 or 1) or a container (text opening with a bracket).
    """
    def could_be_boolean(v):
        return F.when(v.isin(0, 1), _text(leaf).isin("true", "false")).otherwise(F.lit(False))

    if type_ == "string":
        return _text(leaf), _is_container(leaf)
    if type_ == "boolean":
        bad = _number(leaf).isNotNull() & ~_text(leaf).isin("true", "false")
        return F.try_variant_get(leaf, "$", "boolean"), bad
    if type_ == "double":
        value = _number(leaf)
        finite = _text(leaf).rlike(NUMBER) & (F.abs(value) < float("inf"))
        return F.when(finite, value), could_be_boolean(value)
    dec = F.try_variant_get(leaf, "$", _NUMERIC_READ)
    return F.round(dec, 0).try_cast(type_), could_be_boolean(dec)


def _json_number(v: Column, path: str) -> Column:
    """The value at ``path`` if JSON writes it as a number; text is none."""
    leaf = _leaf(v, path)
    return F.when(F.schema_of_variant(leaf).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), _number(leaf))


def _device_position() -> Column:
    """Where the frame says its device is, as far as it gives numbers."""
    place = _leaf_col("_devLocation")
    return F.struct(_json_number(place, "$.latitude").alias("latitude"), _json_number(place, "$.longitude").alias("longitude"))


def _receivers() -> Column:
    """All receivers of a frame that name their gateway, in order: its id, and
    signal strength and position where they are numbers."""
    def receiver(x):
        name = F.try_variant_get(x, "$.gatewayID", "variant")
        return F.struct(F.when(F.schema_of_variant(name) == "STRING", _text(name)).alias("gateway_id"),
                        _json_number(x, "$.rssi").alias("rssi"), _json_number(x, "$.location.latitude").alias("latitude"),
                        _json_number(x, "$.location.longitude").alias("longitude"))
    found = F.transform(F.try_variant_get(_leaf_col("rxInfo"), "$", "array<variant>"), receiver)
    return F.filter(found, lambda r: r["gateway_id"].isNotNull())


def classify_uplinks(lines: DataFrame, require_time: bool = False, receivers: bool = False) -> DataFrame:
    """Every line with its outcome and, when accepted, its row.

    With ``require_time`` a frame that carries no time is rejected instead of
    loaded as 1970, if nothing else is wrong with it. With ``receivers`` the
    column ``receivers`` lists all gateways that heard the frame, and
    ``device_position`` tells where the device is.

    Split it with ``accepted``, ``rejects`` and ``quarantine`` (or
    ``keep_rows``) rather than a plain filter on an outcome column, which the
    optimizer would push below the projections and inline. To write more
    than one output, stage it once with ``classified``.

    Output columns: the 34 reading columns, then ``line_id``,
    ``source_file``, ``line``, ``_blank``, ``reject_reason`` (NULL unless
    rejected), ``refused_column`` (NULL unless quarantined; the first
    refused column in table order) and ``event_date``.

    The work is split into projections so each path is read once per
    frame: the VARIANT, then its sections, then its leaves, then the typed
    values, checks and outcomes.
    """
    keep = ["line_id", "source_file", "line", "_blank"]
    parsed = parse_json_line(lines.select("line_id", "source_file", "line", is_blank("line").alias("_blank")),
                             "line", "_v", ~F.col("_blank"))
    sections = parsed.select(
        *keep, "_v",
        *[_leaf(F.col("_v"), path).alias(f"_l_{name}") for name, path in SECTIONS.items()],
        _leaf(F.col("_v"), "$._date").alias("_l__date"),
        _leaf(F.col("_v"), "$._timestamp").alias("_l__timestamp"))
    section_cols = [f"_l_{n}" for n in SECTIONS] + ["_l__date", "_l__timestamp"]
    leaf_exprs = []
    for name, path, _ in FRAME_PATHS:
        section, rel = _relative(path)
        src = F.col("_v") if section is None else _leaf_col(section)
        leaf_exprs.append(_leaf(src, rel).alias(f"_l_{name}"))
    leaves = sections.select(*keep, "_v", *section_cols, *leaf_exprs)
    # The object's JSON text is needed for raw_object anyway, and its first
    # character tells whether it is an object.
    kinds = leaves.withColumn("_j_object", F.to_json(_leaf_col("object")))
    kinds = kinds.select("*", F.col("_j_object").startswith("{").alias("_object_ok"),
                         _date_usable(_leaf_col("_date")).alias("_date_usable"))
    # Each leaf is converted once into two columns: its value (NULL when
    # absent, null or refused) and whether it was refused. Reads shared by
    # the two are evaluated once, and the projection stays under the field
    # limit of whole-stage code generation.
    time, time_refused = _event_time()
    typed_cols = [time.alias("_t_time"), time_refused.alias("_r_time")]
    for name, _, type_ in FRAME_PATHS:
        leaf = _leaf_col(name)
        value, bad = _typed(leaf, type_)
        present = _present(leaf)
        refused = present & (value.isNull() | bad)
        typed_cols += [F.when(present & ~refused, value).otherwise(F.lit(None).cast(type_))
                       .alias(f"_t_{name}"), refused.alias(f"_r_{name}")]
    untimed = ~F.col("_date_usable") & _leaf_col("_timestamp").isNull()
    heard = [_receivers().alias("receivers"), _device_position().alias("device_position")] if receivers else []
    typed = kinds.select(*keep, "_j_object", _reject_reason(F.col("line")).alias("_reason"),
                         untimed.alias("_untimed"), *heard, *typed_cols)
    values: dict[str, Column] = {"time": F.col("_t_time")}
    refusals: list[tuple[Column, str]] = [(F.col("_r_time"), "time")]
    for name, _, _ in FRAME_PATHS:
        values[name] = F.col(f"_t_{name}")
        refusals.append((F.col(f"_r_{name}"), name))
    values["raw_object"] = F.coalesce(F.col("_j_object"), F.lit("{}"))
    refused_col = None
    for cond, name in refusals:
        refused_col = F.when(cond, F.lit(name)) if refused_col is None \
            else refused_col.when(cond, F.lit(name))
    # Blank lines carry no outcome; refusals apply only to frames that
    # passed the structural checks.
    blank = F.col("_blank")
    reason = F.when(~blank, F.col("_reason"))
    extra = ["receivers", "device_position"] if receivers else []
    out = typed.select(
        *[values[c].alias(c) for c in READING_COLUMNS], *keep, *extra, "_untimed",
        reason.alias("reject_reason"),
        F.when(~blank & reason.isNull(), refused_col).alias("refused_column"))
    if require_time:
        fine = ~blank & F.col("reject_reason").isNull() & F.col("refused_column").isNull()
        out = out.withColumn("reject_reason", F.when(fine & F.col("_untimed"), F.lit(NO_TIME)).otherwise(F.col("reject_reason")))
    return out.drop("_untimed").withColumn(PARTITION_COLUMN, utc_date("time"))


def outcome() -> Column:
    """What became of a classified line: blank, rejected, quarantined or stored."""
    return (F.when(F.col("_blank"), F.lit(BLANK))
            .when(F.col("reject_reason").isNotNull(), F.lit(REJECTED))
            .when(F.col("refused_column").isNotNull(), F.lit(QUARANTINED))
            .otherwise(F.lit(STORED)))


def classified(lines: DataFrame, folder: str | None = None, require_time: bool = False,
               receivers: bool = False) -> DataFrame:
    """``classify_uplinks`` written once as a Parquet table, by ``outcome``, and read back.

    The table goes to ``folder``, or to a fresh folder under the session's
    shared checkpoint folder. Reading it back parses nothing again, cuts the
    lineage (a lost executor rereads the table), and each outcome is read from
    its own folder. The text of stored lines is not kept.
    """
    from fleetlens.session import new_run_dir
    spark = lines.sparkSession
    path = folder or new_run_dir(spark, "classified")
    every = classify_uplinks(lines, require_time, receivers).withColumn("outcome", outcome())
    staged = every.withColumn("line", F.when(F.col("outcome") != STORED, F.col("line")))
    staged.write.option("compression", "zstd").partitionBy("outcome").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def keep_rows(df: DataFrame, cond: Column, columns: list) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``columns``.

    Written as a one-element array inlined back into rows rather than as a
    filter: the optimizer pushes a filter below the projections it depends
    on and rewrites it in terms of their inputs, which for an outcome column
    of ``classify_uplinks`` inlines the whole classification into the
    predicate (many times over). A generator is not pushed through, so the
    condition is tested once on the computed columns.
    """
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.inline(F.filter(F.array(F.when(cond, row)), lambda x: x.isNotNull())))


def with_outcome(df: DataFrame, wanted: str, columns: list) -> DataFrame:
    """Classified lines of one outcome, projected to ``columns``."""
    if "outcome" in df.columns:
        return df.where(F.col("outcome") == wanted).select(*columns)
    return keep_rows(df, outcome() == wanted, columns)


def accepted(classified: DataFrame) -> DataFrame:
    """Rows to store: ``line_id``, the 34 reading columns and ``event_date``."""
    return with_outcome(classified, STORED, ["line_id", *READING_COLUMNS, PARTITION_COLUMN])


def rejects(classified: DataFrame) -> DataFrame:
    """Lines refused before loading, with the first failing check."""
    return with_outcome(classified, REJECTED,
                        ["line_id", "source_file", "line", F.col("reject_reason").alias("reason")])


def quarantine(classified: DataFrame) -> DataFrame:
    """Frames that passed validation but hold a value their column refuses."""
    return with_outcome(classified, QUARANTINED,
                        ["line_id", "line", F.col("refused_column").alias("column")])


def flatten_uplink_frames(lines: DataFrame) -> DataFrame:
    """Accepted frames as ``line_id`` plus the 34 typed reading columns."""
    return accepted(classify_uplinks(lines)).drop(PARTITION_COLUMN)


def ingest_counts(classified: DataFrame) -> DataFrame:
    """One row: total lines (blanks included), imported, errors, success rate.

    A single global aggregate over the classified lines: one partial row
    per task, then one final row.
    """
    from fleetlens.functions import round_half_up, safe_ratio
    kind = F.col("outcome") if "outcome" in classified.columns else outcome()
    one = classified.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(kind == STORED).alias("imported"),
        F.count_if(kind.isin(REJECTED, QUARANTINED)).alias("errors"))
    rate = round_half_up(safe_ratio(F.col("imported") * F.lit(100.0), F.col("total_lines")), 2)
    return one.select(F.col("total_lines").cast("long"), F.col("imported").cast("long"),
                      F.col("errors").cast("long"), rate.alias("success_rate"))
