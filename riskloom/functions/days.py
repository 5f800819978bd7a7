"""Date and timestamp expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.values import ColumnOrName, as_column

# Daily files are named yyyy_MM_dd.parquet, with an optional "data_" prefix.
DAILY_FILE_NAME = r"(?:data_)?((?!0000)\d{4}_\d{2}_\d{2})\.parquet"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_file_date(file_name: ColumnOrName) -> Column:
    """Parse the date from a daily file name. Return null if the name does not match or the date is invalid."""
    date_str = F.regexp_extract(file_name, rf"\A{DAILY_FILE_NAME}\z", 1)
    return F.replace(date_str, F.lit("_"), F.lit("-")).try_cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def end_of_day(day: ColumnOrName) -> Column:
    """Return the last microsecond of the day as a TIMESTAMP_NTZ."""
    return F.date_add(day, 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")


def ntz_to_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, regardless of the session time zone."""
    since_epoch = as_column(timestamp_ntz) - F.expr(_EPOCH)
    return F.timestamp_seconds(
        since_epoch.cast("interval second").cast("decimal(18, 6)")
    )


def utc_timestamp_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC. Inverse of `ntz_to_utc_timestamp`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        timestamp
    )
