"""Raw ZIP members -> raw message rows and channel index entries.

Only members that ingestion reads are parsed: ``Messages*/.../messages.json``
files (case-sensitive) and exactly ``Messages/index.json``.  Each selected body
is parsed once, as a JSON array of variants (message files) or an object of
variants (the index), so its shape can be checked strictly: a message file must
be an array whose elements are all objects, and the index an object whose
values are all strings or null.  A member of any other shape is reported as
malformed and yields no rows, instead of aborting the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import channel_id_from_path, parse_utc_timestamp

INDEX_PATH = "Messages/index.json"
# The fixed fields of one message object, all read as text; other keys are ignored.
MESSAGE_FIELDS = ("ID", "Timestamp", "Contents", "Attachments")


def member_kind(path: F.Column) -> F.Column:
    return (F.when(path.startswith("Messages") & path.endswith("messages.json"), F.lit("messages"))
            .when(path == INDEX_PATH, F.lit("index")))


def member_listing(members: DataFrame) -> DataFrame:
    """Selected members with kind, channel id (message files only) and size."""
    kind = member_kind(F.col("member_path"))
    return (members.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("archive_id", "member_path", "kind",
                    F.when(F.col("kind") == "messages",
                           channel_id_from_path(F.col("member_path"))).alias("channel_id"),
                    F.length("body").cast("long").alias("body_chars")))


def _only_value(body: F.Column, schema: str) -> F.Column:
    """The JSON value that makes up the whole body; null if anything follows it.

    The parser stops after the first value and would pass over the rest. So the body is
    read as the first element of an array whose second holds the hash of the body:
    no body can bring its own, and a bracket too many leaves the array without one.
    """
    mark = F.sha2(body, 256)
    wrapped = F.concat(F.lit("["), body, F.lit(',["'), mark, F.lit('"]]'))
    # The lambda names the parsed value, so that it isn't parsed again for each use.
    return F.get(F.transform(F.array(F.from_json(wrapped, f"array<{schema}>")), lambda values: F.when(
        (F.size(values) == 2) & F.coalesce(_text(F.get(values, F.lit(1)), schema) == mark, F.lit(False)), F.get(values, F.lit(0)))), F.lit(0))


def _text(mark: F.Column, schema: str) -> F.Column:
    """The text in a one-element array that was parsed with ``schema``."""
    return F.try_variant_get(mark, "$[0]", "string") if schema == "variant" else F.try_variant_get(F.get(mark, F.lit(0)), "$", "string")


def _id_text(element: F.Column) -> F.Column:
    """The ID of a message as text: a string as given, a number as plain digits."""
    text = F.try_variant_get(element, "$.ID", "string")
    number = F.schema_of_variant(F.try_variant_get(element, "$.ID", "variant")) != "STRING"
    written = text.rlike(r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z") & text.rlike("[.eE]")
    return F.when(number & written, text.try_cast("decimal(38,0)").cast("string")).otherwise(text)


def _parsed(members: DataFrame) -> DataFrame:
    """Selected members with their parsed body and a validity flag."""
    path = F.col("member_path")
    kind = member_kind(path)
    selected = members.withColumn("kind", kind).where(F.col("kind").isNotNull())
    # A repeated key keeps its last value, as in other JSON readers, whatever the session says.
    members.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    elements = _only_value(F.when(F.col("kind") == "messages", F.col("body")), "array<variant>")
    entries = F.try_variant_get(_only_value(F.when(F.col("kind") == "index", F.col("body")), "variant"),
                                "$", "map<string,variant>")
    parsed = selected.select(
        "archive_id", "member_path", "kind", F.length("body").cast("long").alias("body_chars"),
        elements.alias("elements"), entries.alias("entries"))
    message_ok = F.coalesce(F.forall(
        "elements", lambda x: x.isNotNull() & F.schema_of_variant(x).startswith("OBJECT")), F.lit(False))
    index_ok = F.coalesce(F.forall(
        F.map_values("entries"),
        lambda x: x.isNull() | F.is_variant_null(x) | (F.schema_of_variant(x) == "STRING")),
        F.lit(False))
    return parsed.withColumn("valid", F.when(F.col("kind") == "messages", message_ok)
                             .otherwise(index_ok))


def member_summaries(members: DataFrame) -> DataFrame:
    """Per selected member: kind, validity, elements parsed and bad send times,
    from a single parse of the body."""
    def bad_time(x):
        return parse_utc_timestamp(F.try_variant_get(x, "$.Timestamp", "string")).isNull()

    usable = F.when(F.col("valid") & (F.col("kind") == "messages"), F.col("elements"))
    return _parsed(members).select(
        "archive_id", "member_path", "kind", "valid",
        F.coalesce(F.size(usable), F.lit(0)).alias("n_rows"),
        F.coalesce(F.size(F.filter(usable, bad_time)), F.lit(0)).alias("n_bad_times"))


def malformed_members(members: DataFrame) -> DataFrame:
    """Selected members whose body is not of the expected shape."""
    return _parsed(members).where(~F.col("valid")).select(
        "archive_id", "member_path", "kind", "body_chars")


def parse_message_members(members: DataFrame) -> DataFrame:
    """One raw row per element of every well-formed message file, in file order.

    The body is parsed once: an outer explode over the parsed array of a valid
    file (null otherwise) keeps Catalyst from inferring a filter that would
    parse the body again, and each field is read from its element by path.
    """
    files = _parsed(members).where(F.col("kind") == "messages")
    usable = F.when(F.col("valid"), F.col("elements"))
    rows = files.select(
        "archive_id", channel_id_from_path(F.col("member_path")).alias("channel_id"),
        F.posexplode_outer(usable).alias("num", "element"))
    rows = rows.where(F.col("num").isNotNull())

    def field(name: str) -> F.Column:
        return F.try_variant_get(F.col("element"), f"$.{name}", "string")

    return rows.select(
        "archive_id", "channel_id", F.col("num").cast("int").alias("num"),
        _id_text(F.col("element")).alias("raw_id"), field("Timestamp").alias("raw_ts"),
        field("Contents").alias("contents"), field("Attachments").alias("raw_attachments"))


def parse_channel_index(members: DataFrame) -> DataFrame:
    """One (archive, channel id, name) row per key of every well-formed index."""
    index = _parsed(members).where(F.col("kind") == "index")
    usable = F.when(F.col("valid"), F.col("entries"))
    entries = index.select("archive_id", F.explode_outer(usable).alias("channel_id", "value")) \
        .where(F.col("channel_id").isNotNull())
    return entries.select("archive_id", "channel_id",
                          F.try_variant_get(F.col("value"), "$", "string").alias("channel_name"))
