"""SQL expressions for timestamps, business dates and durations. The session time zone is UTC."""

# Month-day pairs valid in every year. February 29 is matched separately, for leap years only.
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = rf"(?!0000)\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29"
# Seconds and fractional seconds are optional. The UTC offset is required and limited to 18 hours.
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_OFFSET = r"[Zz]|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)"

TIMESTAMP_PATTERN = f"(?:{_DATE})[Tt ]{_TIME}(?:{_OFFSET})"
MICROSECOND_FORMAT = r"yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSXXX"


def parse_timestamp(text: str) -> str:
    """Parse `text`, which must match `TIMESTAMP_PATTERN`, as a timestamp.

    A plain cast would reject lowercase letters and omitted seconds.
    """
    with_seconds = (
        f"if(substr({text}, 17, 1) = ':', {text}, overlay({text}, ':00', 17, 0))"
    )
    return f"cast(replace(replace({with_seconds}, 't', 'T'), 'z', 'Z') AS timestamp)"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp in canonical form: UTC, with six fractional digits unless all are zero."""
    return f"replace(date_format({timestamp}, '{MICROSECOND_FORMAT}'), '.000000', '')"


def format_date(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd."""
    return f"cast(to_date({timestamp}) AS string)"


def format_month(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM."""
    return f"date_format({timestamp}, 'yyyy-MM')"


def seconds_between(start: str, end: str) -> str:
    """Compute the seconds from `start` to `end`, floored, using integer arithmetic."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return f"({micros} - pmod({micros}, 1000000)) DIV 1000000"
