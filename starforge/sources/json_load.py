"""JSON loads into the staging tables.

``load_json_paths`` fills the event columns by position from an ordered JSONPath list (each line
of the log is one object). ``load_json_auto`` fills the catalogue columns from top-level keys of
the same name (each document is one object, possibly spread over many lines).

``parse_fields`` serves both. It reads all fields of a text in one pass and reports a text that is not
exactly one JSON object, or a value that does not convert, as a value. The loads fail on either, so a
write of their rows commits nothing; ``parse_with_problems`` keeps both kinds of line apart instead.
Keys match case-sensitively; absent keys and JSON null give NULL; other keys are ignored.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.coerce import is_number, plain_number, whole_number
from starforge.session import spread
from starforge.sources.delivery import read_jsonpaths
from starforge.tables import STAGING_EVENTS, STAGING_SONGS

# JSON insignificant white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"
# Spark's JSON reader accepts more than the standard unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The reader turns numbers with a point or an exponent into doubles, which could lose digits if there are more
# than 15 or the exponent is large. Every text is searched for them, from the point or exponent: few characters
# are one, and looking at each run of digits takes twice as long. Some shorter numbers are found too.
_LONG_NUMBER = (
    r"[.eE](?:[0-9]{13}|(?<=[0-9][eE])[+-]?(?:1[5-9]|[2-9][0-9]|[0-9]{3})"
    r"|(?<=[0-9]{4}[.eE])(?:[0-9]{12}|(?<=[0-9]{5}[.eE])[0-9]{3}|(?<=[0-9]{14}[.eE])))"
)
# Any number outside a string, with what lies between it and the number before.
_EACH_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)"
)
_FIRST_KEY = re.compile(r"\$(?:\.([^.\[]+)|\['([^']+)'\])(.*)", re.DOTALL)


def trimmed(c: str) -> Column:
    text = F.col(c)
    # Trimming looks at every character, so it is left out where the braces are the ends already.
    return F.when(_in_braces(text), text).otherwise(F.btrim(text, F.lit(JSON_WHITESPACE)))


def _in_braces(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def is_blank(c: str) -> Column:
    """Whether a line is empty or Unicode white space only."""
    return ~F.col(c).startswith("{") & F.col(c).rlike(r"^(?U)\s*$")


def delivery_day(file_path: str) -> Column:
    """The day a log file was delivered, from the YYYY/MM/DD folders of its path."""
    return F.make_date(*[F.regexp_extract(file_path, r"(\d{4})/(\d{2})/(\d{2})/", i).try_cast("int") for i in (1, 2, 3)])


def nonblank_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Drop blank lines; add ``_text``, the trimmed line."""
    return lines.where(~is_blank(text_col)).withColumn("_text", trimmed(text_col))


def _exact(text: Column) -> Column:
    """``text`` with its numbers quoted if one of them could lose digits."""
    return F.when(text.rlike(_LONG_NUMBER), F.regexp_replace(text, _EACH_NUMBER, '$1"$2"')).otherwise(text)


def _objects(text: Column, keys: list[str]) -> tuple[Column, Column]:
    """(objects, sound): structs of the texts at ``keys``, and whether ``text`` is exactly one JSON object.

    The text is read as the first element of an array that ends with an object of our own. Its random key
    is in the second of two elements only if the text is one object with nothing behind it.
    """
    mark = uuid.uuid4().hex
    schema = T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in [*keys, mark]]))
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{mark}":""}}]'))
    found = F.from_json(F.when(_in_braces(text), listed), schema, STRICT_JSON)
    return found, (F.size("_objects") == 2) & F.get("_objects", F.lit(1))[mark].isNotNull()


def parse_fields(rows: DataFrame, fields: list[tuple[str, str, T.DataType]], keep: list[str], padded: bool = False) -> DataFrame:
    """``keep``, the (name, path, type) fields of each ``_text``, ``_malformed`` and ``_unconvertible``.

    ``_malformed`` tells that the text is not exactly one JSON object; all fields are then NULL.
    ``_unconvertible`` names the first field whose value does not convert, if any. Each step reads the
    columns of the one before, so a text is parsed and a value converted once. With ``padded``, a
    string may have white space around its number.
    """
    parts = [_FIRST_KEY.fullmatch(path) for _, path, _ in fields]
    if not all(parts):
        raise ValueError(f"every JSONPath must name a key first: {[p for _, p, _ in fields]}")
    keys = [p[1] or p[2] for p in parts]
    found, sound = _objects(F.col("_exact"), list(dict.fromkeys(keys)))

    def text(key: str, rest: str) -> Column:
        value = F.col("_object")[key]
        return F.get_json_object(value, f"${rest}") if rest else value

    names = [name for name, _, _ in fields]
    numbers = {name: dtype for name, _, dtype in fields if is_number(dtype)}
    rest = [*keep, "_malformed", *(n for n in names if n not in numbers)]
    exact = rows.select(*keep, _exact(F.col("_text")).alias("_exact"))
    found_objects = exact.select(*keep, found.alias("_objects"))
    objects = found_objects.select(*keep, F.when(sound, F.get("_objects", F.lit(0))).alias("_object"))
    texts = objects.select(*keep, F.col("_object").isNull().alias("_malformed"), *[text(k, p[3]).alias(n) for n, k, p in zip(names, keys, parts)])
    given = {n: F.nullif(F.col(n), F.lit("")) for n in numbers}
    values = {n: F.trim(v) if padded else v for n, v in given.items()}
    cast = texts.select(*rest, *[v.alias(n) for n, v in values.items()], *[v.try_cast(numbers[n]).alias(f"_{n}") for n, v in values.items()])
    # Most numbers are spelled as their value is written. Only others are examined, in one array: that conversion
    # is compiled once instead of once per column.
    usual = {n: F.col(f"_{n}").cast("string") == F.col(n) for n in numbers}
    unusual = F.array(*[F.when(~F.coalesce(u, F.lit(False)), F.col(n)) for n, u in usual.items()]).cast("array<string>")
    split = cast.select(*rest, *[F.when(u, F.col(f"_{n}")).alias(n) for n, u in usual.items()], unusual.alias("_given"))
    plain = split.select("*", F.transform("_given", plain_number).alias("_plain"))
    typed = plain.select(*rest, "_given", *[F.coalesce(n, whole_number(F.col("_plain")[i], t)).alias(n) for i, (n, t) in enumerate(numbers.items())])
    failed = [F.when(F.col("_given")[i].isNotNull() & F.col(n).isNull(), F.lit(n)) for i, n in enumerate(numbers)]
    return typed.select(*keep, *names, "_malformed", F.coalesce(*failed, F.lit(None).cast("string")).alias("_unconvertible"))


def all_sound(parsed: DataFrame, names: list[str]) -> DataFrame:
    """The columns ``names``; evaluating any of them fails on a malformed text or unconvertible value."""
    what = F.when(F.col("_malformed"), F.lit("not exactly one JSON object")).otherwise(F.concat(F.lit("cannot convert "), "_unconvertible"))
    failure = F.raise_error(F.concat(what, F.lit(" in "), F.coalesce("file_path", F.lit("a text"))))
    bad = F.col("_malformed") | F.col("_unconvertible").isNotNull()
    # A filter on these rows would be moved below the parsing, and then parse each text again for every
    # column that it names. It is not moved below the unpacking of an array.
    return parsed.select(F.inline(F.when(bad, failure).otherwise(F.array(F.struct(*names)))))


def event_fields(log_jsonpaths: DataFrame | list[str], schema: T.StructType = STAGING_EVENTS) -> list[tuple[str, str, T.DataType]]:
    """(column, path, type) of every staging column: column p is filled from JSONPath p."""
    paths = (
        log_jsonpaths if isinstance(log_jsonpaths, list)
        else read_jsonpaths(log_jsonpaths, len(schema.fields))
    )
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} JSONPaths for {len(schema.fields)} staging columns")
    return [(f.name, p, f.dataType) for f, p in zip(schema.fields, paths)]


def load_json_paths(
    log_lines: DataFrame, log_jsonpaths: DataFrame | list[str], schema: T.StructType = STAGING_EVENTS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Event log lines → staging_events rows, preceded by the columns ``keep`` of the line (its file_path).

    Blank lines are skipped; every other line gives exactly one row, so re-delivered lines give
    repeated rows. Column p takes the value at JSONPath p.
    """
    fields = event_fields(log_jsonpaths, schema)
    lines = nonblank_lines(spread(log_lines.select("file_path", "line")))
    return all_sound(parse_fields(lines, fields, ["file_path"], padded=True), [*keep, *schema.names])


def load_json_auto(song_docs: DataFrame, schema: T.StructType = STAGING_SONGS) -> DataFrame:
    """Catalogue documents → staging_songs rows, one per document (repeats kept); a blank one fails."""
    docs = spread(song_docs.select("file_path", "body")).withColumn("_text", trimmed("body"))
    fields = [(f.name, f"$['{f.name}']", f.dataType) for f in schema.fields]
    return all_sound(parse_fields(docs, fields, ["file_path"], padded=True), schema.names)


def parse_with_problems(log_lines: DataFrame, log_jsonpaths: DataFrame | list[str]) -> DataFrame:
    """Every non-blank line: its identity, its staging columns, and what is wrong with it, if anything.

    ``reason`` is 'malformed' for a line that is not exactly one JSON object, 'unconvertible' for one with
    a value that its column does not take, else NULL. ``column_name`` is the first such column, and
    ``line`` the text of a line with a problem.
    """
    fields = event_fields(log_jsonpaths)
    lines = nonblank_lines(spread(log_lines.select("file_path", "line_no", "line")))
    parsed = parse_fields(lines, fields, ["file_path", "line_no", "line"])
    reason = F.when(F.col("_malformed"), "malformed").when(F.col("_unconvertible").isNotNull(), "unconvertible")
    return parsed.select(
        "file_path", "line_no", F.when(reason.isNotNull(), F.col("line")).alias("line"), reason.alias("reason"),
        F.col("_unconvertible").alias("column_name"), *STAGING_EVENTS.names,
    )


# Numeric event fields shown by ``coerce_numeric_fields``: output column, JSON key, type.
NUMERIC_EVENT_FIELDS = [
    ("userid", "userId", T.IntegerType()),
    ("sessionid", "sessionId", T.IntegerType()),
    ("itemInSession", "itemInSession", T.IntegerType()),
    ("status", "status", T.IntegerType()),
    ("ts", "ts", T.LongType()),
    ("length", "length", T.DecimalType(18, 0)),
    ("registration", "registration", T.DecimalType(18, 0)),
]


def coerce_numeric_fields(log_lines: DataFrame) -> DataFrame:
    """Per non-blank log line: its identity and the numeric fields converted to staging types."""
    lines = nonblank_lines(spread(log_lines.select("file_path", "line_no", "line")))
    fields = [(name, f"$['{key}']", dtype) for name, key, dtype in NUMERIC_EVENT_FIELDS]
    return all_sound(parse_fields(lines, fields, ["file_path", "line_no"], padded=True), ["file_path", "line_no", *[f[0] for f in fields]])
