"""Send times: strict parsing, zone conversion and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A send time is a UTC wall time written YYYY-MM-DD, a space or T, HH:MM:SS and
# an optional fraction of 1 to 6 digits, with nothing after it.
ACCEPTED_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# The same followed by Z or a +HH:MM / -HH:MM offset (rejected as 'offset').
OFFSET_TIME = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})\z"


def _to_ntz(text: Column) -> Column:
    # The pattern check comes first, so the cast only decides whether the
    # digits form a real calendar date and time (Feb 30 or 25:00 give null).
    return F.translate(text, "T", " ").try_cast("timestamp_ntz")


def parse_utc_timestamp(text: Column) -> Column:
    """timestamp_ntz of an accepted send time, null for anything else."""
    return F.when(text.rlike(ACCEPTED_TIME), _to_ntz(text))


def timestamp_reject_reason(text: Column) -> Column:
    """Null for an accepted send time, else 'offset' or 'unparseable'."""
    prefix = F.regexp_extract(text, OFFSET_TIME, 1)
    return (F.when(parse_utc_timestamp(text).isNotNull(), F.lit(None).cast("string"))
            .when(text.rlike(OFFSET_TIME) & _to_ntz(prefix).isNotNull(), F.lit("offset"))
            .otherwise(F.lit("unparseable")))


def localize(ts_utc: Column, zone: Column) -> Column:
    """Show a UTC wall time in an IANA zone, honouring daylight saving."""
    return F.convert_timezone(F.lit("UTC"), zone, ts_utc)


def month_label(year: Column, month: Column) -> Column:
    """Unpadded month, a slash and the year's last two digits: 3/05, 12/20."""
    return F.concat(month.cast("string"), F.lit("/"),
                    F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0"))


def hour_label(hour: Column) -> Column:
    """12am, 1am .. 11am, 12pm, 1pm .. 11pm for hours 0 to 23."""
    return F.concat((F.pmod(hour + 11, F.lit(12)) + 1).cast("string"),
                    F.when(hour < 12, F.lit("am")).otherwise(F.lit("pm")))
