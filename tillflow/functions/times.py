"""Date, time and arrival slot helpers, all in UTC."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

SLOT_SECONDS = 5
# Device timestamps are valid from 1970-01-01 (inclusive) to 2100-01-01 (exclusive).
EPOCH_MS_LIMIT = 4_102_444_800_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp as a two-digit string."""
    return pad_two_digits(pmod(time_bucket(timestamp, 3600), 24))


def utc_minute(timestamp: Column | str) -> Column:
    """Return the UTC minute of a timestamp as a two-digit string."""
    return pad_two_digits(pmod(time_bucket(timestamp, 60), 60))


def pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_seconds`` that contains a timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_slot(timestamp: Column | str) -> Column:
    """Return the five-second slot of a timestamp. Messages in the same slot are treated as arriving together."""
    return time_bucket(timestamp, SLOT_SECONDS)


def slot_end(timestamp: Column | str) -> Column:
    return timestamp_seconds((time_slot(timestamp) + 1) * SLOT_SECONDS)


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr(f"INTERVAL {count:d} SECONDS")


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check that a device timestamp in epoch milliseconds falls in the years 1970 to 2099."""
    return epoch_ms.between(0, EPOCH_MS_LIMIT - 1)


def epoch_ms_parts(epoch_ms: str) -> dict[str, Column]:
    """Derive the ``dt``, ``hr`` and ``mi`` columns from epoch milliseconds."""
    timestamp = timestamp_millis(epoch_ms)
    return {
        "dt": utc_day(timestamp),
        "hr": utc_hour(timestamp),
        "mi": utc_minute(timestamp),
    }


def parse_day(day: str | datetime.date) -> datetime.date:
    """Parse a user-supplied date, raising ``ValueError`` if it is invalid."""
    try:
        return datetime.datetime.strptime(str(day), "%Y-%m-%d").date()
    except ValueError:
        raise ValueError(f"{day!r} is not a date of the form yyyy-MM-dd.") from None


def start_of_day(day: datetime.date, offset_days: int = 0) -> Column:
    """Return the timestamp of midnight UTC on ``day`` plus ``offset_days``."""
    return timestamp_seconds(
        (unix_date(lit(day)).cast("bigint") + offset_days) * 86_400
    )


def timestamp_literal(text: str) -> Column:
    """Parse an ISO date or datetime into a timestamp literal, assuming UTC if it has no offset."""
    parsed = datetime.datetime.fromisoformat(text)
    return lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=datetime.UTC))
