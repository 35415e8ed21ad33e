"""UTC hour and date expressions that are independent of the session time zone."""

MICROS_PER_HOUR = 3_600_000_000


def epoch_hour(timestamp: str) -> str:
    """Return the number of whole hours since the Unix epoch."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {MICROS_PER_HOUR})) div {MICROS_PER_HOUR})"


def hour_start(hour: str) -> str:
    return f"timestamp_seconds({hour} * 3600)"


def epoch_hour_to_date(hour: str) -> str:
    return f"date_from_unix_date(int(floor({hour} / 24)))"


def timestamp_to_date(timestamp: str) -> str:
    return epoch_hour_to_date(epoch_hour(timestamp))


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"
