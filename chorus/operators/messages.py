"""Message-topic operators: decode, parse, validate and encode wire records.

A landed message carries ``partition``, ``offset``, ``timestamp`` and the raw
``value`` bytes.  Parsing decodes the bytes as UTF-8 (invalid sequences
become U+FFFD), parses the JSON once into a VARIANT and then checks the JSON
type of every field, so a message is either accepted with typed fields or
sent, unchanged, to quarantine.  Nothing is dropped silently and one bad
record never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.schemas import POST_FIELDS, SCORED_FIELDS

TEXT_FIELDS = ("tweet_id", "user_name", "user_id", "tweet_body", "tags")
MESSAGE_META = ("partition", "offset", "timestamp")

# JSON's number types as a VARIANT names them: BIGINT, DOUBLE and DECIMAL(p,s).
_NUMBER_TYPE = r"^(BIGINT|DOUBLE|DECIMAL.*)$"
# Accepted spellings of a post time, always in UTC, as pattern and format:
# "2026-03-04 16:00:05+00:00" and "2026-03-04T16:00:05.000Z".
TIME_SPELLINGS = {
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\+00:00\z": "yyyy-MM-dd HH:mm:ssXXX",
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
# A finite decimal number written as text, as the score travels.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; invalid sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def parse_time_text(text: Column) -> Column:
    """A post time from either accepted spelling, else null."""
    return F.coalesce(*[F.when(F.regexp_like(text, F.lit(pattern)), F.try_to_timestamp(text, F.lit(fmt)))
                        for pattern, fmt in TIME_SPELLINGS.items()])


def parse_object(text: Column) -> Column:
    """A JSON text as a VARIANT, null unless it is exactly one value.

    The JSON reader stops after the first value and ignores what follows.
    Inside brackets anything after the value is an error or a second element.
    Only a text that closes the bracket itself gets past that; the same text
    cannot also close a brace in that place, so it is read once more in braces.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closes = F.regexp_like(text, F.lit(r"\}\s*\]"))
    whole = F.when(closes, F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()).otherwise(F.lit(True))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone & whole, F.try_variant_get(listed, "$[0]", "variant"))


def written_number(field: str, value: Column) -> Column:
    """A number field of the JSON in ``_text`` as it is written there, given the text of its ``value``.

    Spark's JSON functions write 1.50 as 1.5.  An inner object may have a
    field of the same name, so the value decides which number is meant.
    """
    numbers = F.regexp_extract_all("_text", F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    place = F.array_position(numbers.try_cast("array<double>"), value.try_cast("double"))
    return F.coalesce(F.try_element_at(numbers, F.nullif(place, F.lit(0)).cast("int")), value)


def with_fields(messages: DataFrame, fields, time_field: str = "created_at",
                bool_field: str = "retweet") -> DataFrame:
    """Parse each value once and extract every field's JSON type and text once.

    The document and the per-field facts come out of one-element generators.
    Filters on columns derived from them cannot be pushed below a generator,
    so the acceptance checks read these columns instead of re-parsing the
    value inside a pushed-down filter.  Each text has a generator of its own,
    because Java compiles only methods of moderate length.  For each field
    ``f``: ``_t_f`` is its JSON type (null when missing, ``VOID`` for JSON
    null); the time field is also parsed (``_p_``), the flag read as a boolean
    (``_b_``) and every other field as text (``_s_``), a number as it is written.
    """
    def generated(df: DataFrame, *items: Column) -> DataFrame:
        return df.select("*", F.inline(F.array(F.struct(*items))))

    text = generated(messages, decode_value(F.col("value")).alias("_text"))
    parsed = generated(text, parse_object(F.col("_text")).alias("_doc"))
    d = F.col("_doc")
    parsed = generated(
        parsed, (d.isNotNull() & F.regexp_like("_text", F.lit(r"\A[ \t\r\n]*\{"))).alias("_object"),
        *[F.schema_of_variant(F.variant_get(d, f"$.{f}", "variant")).alias(f"_t_{f}") for f in fields])
    parsed = generated(
        parsed, parse_time_text(F.try_variant_get(d, f"$.{time_field}", "string")).alias(f"_p_{time_field}"),
        F.try_variant_get(d, f"$.{bool_field}", "boolean").alias(f"_b_{bool_field}"))
    for f in fields:
        if f not in (time_field, bool_field):
            text_of = F.try_variant_get(d, f"$.{f}", "string")
            parsed = generated(parsed, F.when(_number(f), written_number(f, text_of)).otherwise(text_of).alias(f"_s_{f}"))
    return parsed.drop("_doc", "_text")


def _type(name: str) -> Column:
    return F.col(f"_t_{name}")


def _number(name: str) -> Column:
    return F.regexp_like(_type(name), F.lit(_NUMBER_TYPE))


def _text_ok(name: str) -> Column:
    return _type(name).isNull() | _type(name).isin("STRING", "VOID") | _number(name)


def _time_state(name: str):
    t = _type(name)
    parsed = F.when(t == "STRING", F.col(f"_p_{name}"))
    return t.isNull() | (t == "VOID") | parsed.isNotNull(), parsed


def _bool_state(name: str):
    t = _type(name)
    return t.isNull() | t.isin("BOOLEAN", "VOID"), F.when(t == "BOOLEAN", F.col(f"_b_{name}"))


def _all(checks) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out & F.coalesce(c, F.lit(False))
    return out


def _select_parsed(df: DataFrame, messages: DataFrame, values: dict, names, accepted: Column) -> DataFrame:
    return df.select(*[c for c in messages.columns],
                     *[F.when(accepted, values[f]).alias(f) for f in names],
                     accepted.alias("_accepted"))


def parse_posts(messages: DataFrame) -> DataFrame:
    """Parse raw post messages into the seven post fields plus ``_accepted``.

    A message is accepted when its value is one JSON object whose present
    fields are readable: text fields hold a string or number, ``retweet`` a
    boolean and ``created_at`` one of the two time spellings.  Missing fields
    and JSON nulls give nulls; extra fields are ignored.
    """
    df = with_fields(messages, POST_FIELDS)
    time_ok, time_value = _time_state("created_at")
    bool_ok, bool_value = _bool_state("retweet")
    accepted = _all([F.col("_object"), time_ok, bool_ok] + [_text_ok(f) for f in TEXT_FIELDS])
    values = {f: F.col(f"_s_{f}") for f in TEXT_FIELDS}
    values["created_at"] = time_value
    values["retweet"] = bool_value
    return _select_parsed(df, messages, values, POST_FIELDS, accepted)


def parse_scored(messages: DataFrame) -> DataFrame:
    """Parse scored messages into typed records plus ``_accepted``.

    Required: ``tweet_id`` and ``user_id`` (string or number), ``retweet``
    (boolean), ``created_at`` (a time text) and ``score`` (a finite decimal
    number, as a JSON number or in a JSON string).  ``user_name``, ``tweet_body`` and
    ``tags`` may be missing or null.
    """
    df = with_fields(messages, SCORED_FIELDS)
    time_ok, time_value = _time_state("created_at")
    bool_ok, bool_value = _bool_state("retweet")
    score_text = F.when((_type("score") == "STRING") | _number("score"), F.col("_s_score"))
    score_ok = (F.regexp_like(score_text, F.lit(DECIMAL_TEXT))
                & (F.abs(score_text.try_cast("double")) < F.lit(float("inf"))))
    required = [F.col(f"_s_{f}").isNotNull() & _text_ok(f) for f in ("tweet_id", "user_id")]
    optional = [_text_ok(f) for f in ("user_name", "tweet_body", "tags")]
    accepted = _all([F.col("_object"), time_ok & time_value.isNotNull(), bool_ok & bool_value.isNotNull(),
                     score_ok] + required + optional)
    values = {f: F.col(f"_s_{f}") for f in TEXT_FIELDS}
    values["created_at"] = time_value
    values["retweet"] = bool_value
    values["score"] = score_text.try_cast("double")
    return _select_parsed(df, messages, values, SCORED_FIELDS, accepted)


def accepted(parsed: DataFrame, keep=MESSAGE_META) -> DataFrame:
    """Accepted messages: position columns and the parsed fields."""
    fields = [c for c in parsed.columns if c not in ("key", "value", "topic", "timestampType", "_accepted")
              and c not in MESSAGE_META]
    return parsed.where(F.col("_accepted")).select(*keep, *fields)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected messages, unchanged, for the quarantine table."""
    return parsed.where(~F.col("_accepted")).select("topic", "partition", "offset", "timestamp", "value")


def encode_posts(df: DataFrame) -> DataFrame:
    """Each post as indented UTF-8 JSON, nulls written as null, in ``value``."""
    doc = F.to_json(F.struct(*[F.col(c) for c in POST_FIELDS]),
                    {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx"})
    return df.select(F.encode(_indent(doc), "UTF-8").alias("value"))


def _indent(doc: Column) -> Column:
    """Spread a flat one-line JSON object over lines with two-space indents."""
    body = F.regexp_replace(doc, r'^\{|\}$', "")
    # A comma followed by an unescaped quote cannot lie inside a JSON string,
    # so it separates two members.
    spread = F.regexp_replace(body, r',(?="[a-z_]+":)', ",\n  ")
    spaced = F.regexp_replace(spread, r'(^|\n  )("[a-z_]+"):', "$1$2: ")
    return F.concat(F.lit("{\n  "), spaced, F.lit("\n}"))


def encode_scored(df: DataFrame) -> DataFrame:
    """Each scored post as one-line JSON, null fields omitted, score as text of one to four decimals."""
    score_text = F.regexp_replace(F.format_string("%.4f", F.col("score")), r"(\.\d+?)0+$", "$1")
    score_text = F.when(F.col("score").isNotNull(), score_text)
    cols = [F.col(c) for c in POST_FIELDS] + [score_text.alias("score")]
    doc = F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"})
    return df.select(F.encode(doc, "UTF-8").alias("value"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct value: its first delivery and how often it came.

    Values are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per message instead of the whole document, and partial
    aggregation reduces a value redelivered many times on the map side.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (messages.where(F.col("value").isNotNull())
            .groupBy(F.sha2(F.col("value"), 256).alias("_digest"))
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("deliveries"))
            .select(F.col("_f.partition").alias("partition"), F.col("_f.offset").alias("offset"),
                    F.col("_f.timestamp").alias("first_seen"), "deliveries"))


def lateness_report(posts: DataFrame) -> DataFrame:
    """Per UTC day of post time: messages and how late they reached the topic."""
    late = (F.unix_micros("timestamp") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    df = posts.where(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("day"),
                                                              late.alias("_late"))
    return df.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("_late") > 60, 1)).alias("late_1m"),
        F.count(F.when(F.col("_late") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("_late") > 86400, 1)).alias("late_1d"),
        F.max("_late").alias("max_lateness"),
    )

