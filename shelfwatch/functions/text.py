"""Text and HTML column expressions used when a report is rendered.

Numbers stay numeric until these run, at the very end of a report.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A promotion end stored as this timestamp means "no end".
PROMO_END_SENTINEL = "1970-01-01 00:00:02"
# Report stamps are shown at this fixed offset from UTC, in this layout.
STAMP_OFFSET_HOURS = -4
STAMP_FORMAT = "%m-%d-%Y %H:%M:%S"
# Inline styles of highlighted cells.
RED_SPAN = '<span style="color:red">'
GREEN_SPAN = '<span style="color:green">'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_text(value: Column | str) -> Column:
    """``12.5`` -> ``'12.50%'``: two fixed decimals, half away from zero; NULL -> ''."""
    v = _col(value).cast("double")
    return F.coalesce(F.concat(F.round(v, 2).cast("decimal(38,2)").cast("string"), F.lit("%")),
                      F.lit(""))


def pct_value(text: Column | str) -> Column:
    """Percent text (``'12.50%'``) back to its number; any other text reads NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?%\z"), F.btrim(t, F.lit("%")).try_cast("double"))


def whole_value(text: Column | str) -> Column:
    """The whole number in a text; any other text reads NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


def date_value(text: Column | str) -> Column:
    """The date in a ``yyyy-MM-dd`` text; any other text reads NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("date"))


def plain_text(value: Column | str) -> Column:
    """Any value as text, NULL as ''."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))


def html_escape(value: Column | str) -> Column:
    """Escape the five HTML-special characters of a text value."""
    out = _col(value).cast("string")
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def cell_text(value: Column | str) -> Column:
    """A value as escaped HTML cell text, NULL as ''."""
    return html_escape(plain_text(value))


def promo_text(end: Column | str) -> Column:
    """Promotion end as ``yyyy-MM-dd``; ``-`` for NULL or the no-end sentinel."""
    e = _col(end)
    return F.when(e.isNull() | (e == ts_lit(PROMO_END_SENTINEL)), F.lit("-")
                  ).otherwise(F.date_format(utc_date(e), "yyyy-MM-dd"))


def highlight_above(text: Column, value: Column, above: float = 4.99) -> Column:
    """Wrap ``text`` in a red span when ``value`` exceeds ``above``."""
    return F.when(value > F.lit(above), F.concat(F.lit(RED_SPAN), text, F.lit("</span>"))
                  ).otherwise(text)


def highlight_top(flag: Column) -> Column:
    """Wrap a ``Yes`` top label in a green span."""
    return F.when(flag == "Yes", F.concat(F.lit(GREEN_SPAN), flag, F.lit("</span>"))
                  ).otherwise(flag)


def parse_ts(value: str | datetime) -> datetime:
    """A naive UTC datetime from ``'yyyy-MM-dd HH:mm[:ss]'`` text or a datetime; an offset is converted."""
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value))
    return value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value


def ts_text(value: str | datetime) -> str:
    return parse_ts(value).isoformat(sep=" ")


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, whatever the session time zone."""
    return F.lit(ts_text(value) + "Z").cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def report_stamp(as_of: str | datetime, hourly: bool = False) -> str:
    """``as_of`` at the fixed report offset as ``MM-dd-yyyy HH:mm:ss``.

    ``hourly`` truncates to the hour, as the contact-center report does.
    """
    local = parse_ts(as_of) + timedelta(hours=STAMP_OFFSET_HOURS)
    if hourly:
        local = local.replace(minute=0, second=0, microsecond=0)
    return local.strftime(STAMP_FORMAT)
