"""Parsers for the record layouts the jobs read, as column expressions.

Every parser is total: malformed input gives nulls or a ``False`` validity
flag rather than an exception, so a filter decides what to keep and bad rows
can be quarantined instead of failing the job.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import split_keep_inner, tokens, unsigned_long

# Access-log lines: the number of space-separated fields a complete line has.
ACCESS_LOG_MIN_FIELDS = 12

# English month abbreviations used in access-log times.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_TIME_TOKEN = r"^\[[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ZONE_TOKEN = r"^[+-][0-9]{4}\]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_traffic(value: Column | str = "value") -> Column:
    """The tab-split fields of a traffic record, trailing empty fields dropped."""
    return split_keep_inner(_col(value), "\t")


def _tok(t: Column, i: int) -> Column:
    """Token i (0-based) or null when the line is shorter."""
    return F.get(t, i)


# ---------------------------------------------------------------- access log


def access_log_fields(value: Column | str = "value", token_array: Column | None = None) -> dict[str, Column]:
    """Named expressions over one access-log line.

    ``n_tokens`` counts single-space tokens; ``complete`` says whether the line
    has enough of them. The eight output fields are strings as written: the
    time loses its leading '[' and the agent is token 11 plus token 12 when
    present. ``status_code`` is the status as an int when it is a decimal
    integer, ``bytes_sent`` the body size when it is one.

    Pass ``token_array``, a column already holding ``tokens(value)``, when a
    job uses several fields: Catalyst inlines a projected expression into
    every filter that refers to it, so splitting once in a projection of its
    own keeps the split from being repeated per field.
    """
    t = tokens(_col(value)) if token_array is None else token_array
    n = F.size(t)
    status = _tok(t, 8)
    status_is_int = status.rlike(r"^[0-9]+$")
    body = _tok(t, 9)
    agent = F.when(n > 12, F.concat_ws(" ", _tok(t, 11), _tok(t, 12))).otherwise(_tok(t, 11))
    return {
        "tokens": t,
        "n_tokens": n,
        "complete": n >= ACCESS_LOG_MIN_FIELDS,
        "remote_addr": _tok(t, 0),
        "remote_user": _tok(t, 1),
        "time_local": F.substring(_tok(t, 3), 2, 1 << 30),
        "request": _tok(t, 6),
        "status": status,
        "status_is_int": F.coalesce(status_is_int, F.lit(False)),
        "status_code": F.when(status_is_int, status.try_cast("int")),
        "status_below_400": F.coalesce(status_is_int & (status.try_cast("bigint") < 400), F.lit(False)),
        "body": body,
        "bytes_sent": F.when(body.rlike(r"^[0-9]+$"), body.try_cast("bigint")),
        "http_referer": _tok(t, 10),
        "user_agent": agent,
        "time_token": _tok(t, 3),
        "zone_token": _tok(t, 4),
    }


def access_log_instant(time_token: Column, zone_token: Column) -> Column:
    """UTC instant (timestamp_ntz) of '[dd/Mon/yyyy:HH:MM:SS' and '+hhmm]' tokens.

    Local time minus the zone offset; null when either token is malformed or
    names an impossible date. Independent of the session time zone.
    """
    well_formed = time_token.rlike(_TIME_TOKEN) & zone_token.rlike(_ZONE_TOKEN)

    def part(start: int, length: int) -> Column:
        return F.substring(time_token, start, length).cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(time_token, 5, 3)).cast("int")
    local = F.try_make_timestamp_ntz(part(9, 4), month, part(2, 2), part(14, 2), part(17, 2), part(20, 2))
    sign = F.when(F.substring(zone_token, 1, 1) == "-", -1).otherwise(1)
    minutes = sign * (
        F.substring(zone_token, 2, 2).cast("int") * 60 + F.substring(zone_token, 4, 2).cast("int")
    )
    return F.when(well_formed, F.timestamp_add("MINUTE", -minutes, local))


def epoch_seconds(ntz: Column) -> Column:
    """Seconds since 1970-01-01 of a UTC wall time (timestamp_ntz), whatever the session zone."""
    days = F.datediff(F.to_date(ntz), F.lit(datetime.date(1970, 1, 1))).cast("long")
    return days * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)


def hour_start(ntz: Column) -> Column:
    """The start of the hour of a timestamp_ntz, computed without the session zone.

    ``date_trunc`` on a timestamp_ntz goes through the session time zone, so
    the hour is rebuilt from the wall-clock fields instead.
    """
    return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.lit(0), F.lit(0))


# ------------------------------------------------------------------- traffic

TRAFFIC_MIN_FIELDS = 5


def traffic_fields(value: Column | str = "value", field_array: Column | None = None) -> dict[str, Column]:
    """Named expressions over one tab-separated traffic record.

    Trailing empty fields are dropped before fields are addressed, so an empty
    last field shifts the fields read from the end. ``up`` and ``down`` are the
    third- and second-from-last fields; ``valid`` says whether both are
    unsigned integers below 2^63 and at least five fields remain.
    ``field_array`` may hold the split fields already (see
    ``access_log_fields``).
    """
    f = split_keep_inner(_col(value), "\t") if field_array is None else field_array
    n = F.size(f)
    enough = n >= TRAFFIC_MIN_FIELDS
    up = F.when(enough, unsigned_long(F.element_at(f, -3)))
    down = F.when(enough, unsigned_long(F.element_at(f, -2)))
    reason = (
        F.when(~enough, F.lit("too_few_fields"))
        .when(up.isNull() | down.isNull(), F.lit("bad_number"))
    )
    epoch = F.trim(_col(F.get(f, 0)))
    epoch_ms = F.when(epoch.rlike(r"^-?[0-9]+$"), epoch.try_cast("bigint"))
    return {
        "fields": f,
        "n_fields": n,
        "phone": F.get(f, 1),
        "host": F.get(f, 4),
        "up": up,
        "down": down,
        "valid": reason.isNull(),
        "reason": reason,
        "epoch_ms": epoch_ms,
    }


PREFIX_BUCKETS = (("136", 0), ("137", 1), ("138", 2), ("139", 3))
OTHER_PREFIX_BUCKET = 4


def phone_prefix_bucket(phone: Column | str) -> Column:
    """Region bucket of a phone: prefix 136 -> 0, 137 -> 1, 138 -> 2, 139 -> 3, else 4."""
    p = _col(phone)
    expr = None
    for prefix, bucket in PREFIX_BUCKETS:
        cond = p.startswith(prefix)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(OTHER_PREFIX_BUCKET)).cast("int")


# ---------------------------------------------------------------- app log

_ENTRY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) ([^ ]+) \[([^\]]*)\]"
# An entry followed by the ' - ' that separates the message.
ENTRY_WITH_MESSAGE = _ENTRY + " - "


def app_log_fields(value: Column | str = "value") -> dict[str, Column]:
    """Named expressions over one application-log line.

    An entry line starts 'YYYY-MM-DD HH:MM:SS,mmm LEVEL [logger]'; other lines
    (stack-trace continuations) have ``is_entry`` false and null fields.
    ``is_message_entry`` also requires the ' - ' that opens the message.
    ``message`` is the text after the first ' - '. ``hour`` is the start of
    the entry's hour (timestamp_ntz), null when its date or hour is not real.
    """
    v = _col(value)
    is_entry = v.rlike(_ENTRY)
    dash = F.instr(v, " - ")
    return {
        "is_entry": is_entry,
        "is_message_entry": v.rlike(ENTRY_WITH_MESSAGE),
        "level": F.when(is_entry, F.regexp_extract(v, _ENTRY, 2)),
        "logger": F.when(is_entry, F.regexp_extract(v, _ENTRY, 3)),
        "message": F.when(is_entry & (dash > 0), F.substring(v, dash + 3, 1 << 30)),
        "hour": F.when(
            is_entry,
            F.try_make_timestamp_ntz(
                F.substring(v, 1, 4).cast("int"), F.substring(v, 6, 2).cast("int"), F.substring(v, 9, 2).cast("int"),
                F.substring(v, 12, 2).cast("int"), F.lit(0), F.lit(0),
            ),
        ),
    }


# -------------------------------------------------------------- friend lists


def friend_line_fields(value: Column | str = "value") -> dict[str, Column]:
    """Person and listed friends of a 'person:f1,f2,...' line.

    ``person`` is the text before the first ':' (null when there is none);
    ``friends`` splits the rest on ',' keeping leading and inner empty pieces
    and dropping trailing ones, each piece exactly as written. 'p:' lists no
    one.
    """
    v = _col(value)
    pos = F.instr(v, ":")
    has = pos > 0
    rest = F.substring(v, pos + 1, 1 << 30)
    friends = F.when(rest == "", F.array().cast("array<string>")).otherwise(split_keep_inner(rest, ","))
    return {
        "person": F.when(has, F.substring(v, 1, pos - 1)),
        "friends": F.when(has, friends),
    }
