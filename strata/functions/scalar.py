"""Scalar column expressions: parsing, time, lookups, cleaning, banding, hashing.

Everything here composes built-in functions, so it stays inside whole-stage
code generation; nothing runs row by row in Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "utc_timestamp_from_text", "iso_date_from_text", "utc_date", "monday_of_week",
    "format_date", "to_utc", "lookup", "title_case_runs", "strip_whitespace", "clip",
    "band", "mismatch_flag", "keyed_uniform", "uniform_in_range", "plain_number",
    "timestamp_text", "count_nulls",
]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp_from_text(text: Column | str) -> Column:
    """Read ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS`` text as a UTC instant.

    Any other form, an impossible date, empty text or NULL gives NULL. The
    offset is part of the parsed text, so the result does not depend on the
    session time zone.
    """
    text = col_of(text)
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$")
    normalised = F.concat(F.regexp_replace(text, "T", " "), F.lit("+00:00"))
    return F.when(shaped, F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def iso_date_from_text(text: Column | str) -> Column:
    """Read text of the exact form ``YYYY-MM-DD`` naming a real day; else NULL."""
    text = col_of(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant on the UTC clock, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def monday_of_week(ts: Column | str) -> Column:
    """00:00 on the Monday of the week of a zoneless timestamp, as ``timestamp_ntz``."""
    ts = col_of(ts)
    day = F.to_date(ts)
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return monday.cast("timestamp_ntz")


def format_date(d: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date as text: ISO by default, or e.g. ``yyyyMMdd``."""
    return F.date_format(col_of(d), fmt)


def to_utc(ts: Column | str, zone: str = "UTC") -> Column:
    """Zoneless wall-clock time in ``zone`` to the UTC instant."""
    return F.to_utc_timestamp(col_of(ts).cast("timestamp_ntz").cast("timestamp"), zone)


def lookup(c: Column | str, mapping: Mapping, value_type: str | None = None) -> Column:
    """Exact-match lookup in a literal map; keys not in the map (and NULL) give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    result = F.try_element_at(F.create_map(*pairs), col_of(c))
    return result.cast(value_type) if value_type else result


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and other Unicode spaces included."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def title_case_runs(c: Column | str) -> Column:
    """Each run of letters gets an upper-case first letter and a lower-case rest.

    ``north-EAST vale`` becomes ``North-East Vale`` (``initcap`` would give
    ``North-east Vale``). The text is split into letter and non-letter runs,
    letter runs are recased, and the runs are joined again.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    recased = F.transform(
        runs,
        lambda run: F.when(run.rlike(r"^\p{L}"),
                           F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))))
        .otherwise(run))
    return F.when(col_of(c).isNotNull(), F.array_join(recased, ""))


def clip(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` would not keep it)."""
    c = col_of(c)
    out = F.when(c.isNull(), F.lit(None))
    if lo is not None:
        out = out.when(c < F.lit(lo), F.lit(lo))
    if hi is not None:
        out = out.when(c > F.lit(hi), F.lit(hi))
    return out.otherwise(c).cast("double")


def band(c: Column | str, tiers: Sequence[tuple[float, str]], default: str | None = None,
         inclusive: bool = True) -> Column:
    """First matching tier of ``c >= threshold`` (or ``>`` when not inclusive);
    ``default`` otherwise, NULL input included."""
    c = col_of(c)
    out = None
    for threshold, label in tiers:
        test = c >= F.lit(threshold) if inclusive else c > F.lit(threshold)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out.otherwise(F.lit(default))


def mismatch_flag(c: Column | str, expected: str) -> Column:
    """1 when the value differs from ``expected`` (case matters), 0 when equal or NULL."""
    c = col_of(c)
    return F.when(c != F.lit(expected), F.lit(1)).otherwise(F.lit(0)).cast("int")


def keyed_uniform(keys: Sequence[Column | str], seed: int, name: str) -> Column:
    """A repeatable draw in [0, 1) that depends only on the key columns, the seed
    and ``name`` (the column being drawn), never on partitioning or row order."""
    h = F.xxhash64(*[col_of(k) for k in keys], F.lit(int(seed)), F.lit(name))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def uniform_in_range(keys: Sequence[Column | str], seed: int, name: str,
                     lo: float, hi: float, places: int) -> Column:
    """A keyed draw scaled to [lo, hi] and rounded to ``places`` decimals."""
    u = keyed_uniform(keys, seed, name)
    return F.round(F.lit(float(lo)) + u * F.lit(float(hi - lo)), places)


def plain_number(c: Column | str) -> Column:
    """A number as plain decimal text with all its digits: no exponent, no
    trailing zeros. Infinity and NaN keep their names."""
    text = col_of(c).cast("string")
    parts = F.regexp_extract
    pattern = r"^(-?)(\d+)(?:\.(\d+))?(?:E([+-]?\d+))?$"
    sign, whole, fraction = (parts(text, pattern, k) for k in (1, 2, 3))
    power = F.coalesce(parts(text, pattern, 4).try_cast("int"), F.lit(0))
    digits = F.concat(whole, fraction)
    point = F.length(whole) + power
    # Pad on both sides so that the point always falls inside the digits.
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits,
                      F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    at = F.greatest(point, F.lit(1))
    left = F.regexp_replace(F.substring(padded, F.lit(1), at), r"^0+(?=\d)", "")
    right = F.regexp_replace(F.substring(padded, at + 1, F.length(padded)), r"0+$", "")
    plain = F.concat(F.when((left == "0") & (right == ""), F.lit("")).otherwise(sign), left,
                     F.when(right == "", F.lit("")).otherwise(F.concat(F.lit("."), right)))
    return F.when(text.rlike(pattern), plain).otherwise(text)


def timestamp_text(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, with ``.ffffff`` only when there are fractional seconds."""
    c = col_of(c)
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(
        F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def count_nulls(c: Column | str) -> Column:
    """Aggregate: rows where the value is NULL (0 when none)."""
    return F.count_if(col_of(c).isNull())
