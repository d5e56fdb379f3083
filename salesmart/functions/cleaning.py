"""Column expressions that turn export text into typed values.

Prices arrive as text such as ``13.50 €``, ``1,234.50 €`` or `` 7.25 `` (with
ASCII or no-break spaces around them).  Dates arrive in several desktop
forms.  Every function here returns a ``Column`` of built-in functions; none
needs a Python UDF.  The date parse binds its value with a lambda function,
which Spark evaluates outside its generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), no-break space included:
# tab, line feed, vertical tab, form feed, carriage return, space, next
# line, no-break space, ogham space mark, en quad through hair space, line
# and paragraph separators, narrow no-break space, medium mathematical
# space, ideographic space.  Spark's own trim removes only ASCII spaces.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

MONEY_TYPE = "decimal(19,4)"

# Date forms of the exports, tried in this order; the first that reads the
# whole text as a real calendar date and time wins.  Month-first forms come
# before day-first ones, so '2/3/2024' is 3 February and '13/2/2024' can only
# be 13 February.  Years have four digits, so two-digit years never fit.
DATE_FORMS = (
    "M/d/yyyy",
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "d/M/yyyy",
    "d/M/yyyy H:mm",
    "d/M/yyyy H:mm:ss",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
)

# The same forms as text shapes: slashed (either field order) and ISO.
_SLASHED = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$"
_ISO = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove outer white space, including no-break and other Unicode spaces."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def trim_headers(df):
    """Strip outer white space from column names (not from values)."""
    return df.toDF(*[name.strip() for name in df.columns])


def currency_text(c: Column | str) -> Column:
    """The number part of a price text: every '€' and ',' removed, then trimmed.

    A comma is always a thousands mark, so ``12,50 €`` becomes ``1250``.
    """
    return unicode_trim(F.translate(_col(c), "€,", ""))


def try_clean_currency(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Price text as an exact decimal, or null where it does not read."""
    return currency_text(c).try_cast(data_type)


def clean_currency(c: Column | str, data_type: str = MONEY_TYPE,
                   what: str = "price") -> Column:
    """Price text as an exact decimal; text that does not read fails the query.

    Null stays null.  ``inf``, ``nan``, other currency signs and empty text
    raise, whatever the session's ANSI setting.
    """
    raw = _col(c)
    parsed = try_clean_currency(raw, data_type)
    return (F.when(raw.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), raw, F.lit("'"))))
            .otherwise(parsed))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once per row.

    A one-element ``transform`` binds the value to a lambda variable, so an
    expensive expression used several times in ``body`` is computed once,
    and the expression tree stays small wherever Catalyst inlines it (a
    pushed-down filter, a collapsed projection).
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text`` (quotes, backslashes and
    non-printing characters escaped)."""
    out = []
    for ch in text:
        if ch in "'\\":
            out.append("\\" + ch)
        elif ch.isprintable() and ord(ch) < 0x7f:
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


# The default date parse as one SQL expression over a text value ``{v}``:
# trimmed text t and its digit fields p are bound once (one-element
# transforms), the shape picks the field order, and try_make_timestamp_ntz
# checks the calendar.  Building it from SQL text is a single call, however
# many times a plan uses it.
_PARSE_SQL = (
    "element_at(transform(array(btrim({v}, " + _sql_string(WHITE_SPACE) + ")), t -> "
    "element_at(transform(array(split(t, '[/ :-]')), p -> "
    "CASE WHEN NOT ("
    "  (CASE WHEN size(p) >= 5 THEN try_cast(p[3] AS INT) ELSE 0 END) < 24 AND "
    "  (CASE WHEN size(p) >= 5 THEN try_cast(p[4] AS INT) ELSE 0 END) < 60 AND "
    "  (CASE WHEN size(p) >= 6 THEN try_cast(p[5] AS INT) ELSE 0 END) < 60) THEN NULL "
    "WHEN t RLIKE " + _sql_string(_SLASHED) + " THEN coalesce("
    "  {stamp_md}, {stamp_dm}) "
    "WHEN t RLIKE " + _sql_string(_ISO) + " THEN {stamp_iso} END), 1)), 1)")
_TIME = ("CASE WHEN size(p) >= 5 THEN try_cast(p[3] AS INT) ELSE 0 END, "
         "CASE WHEN size(p) >= 5 THEN try_cast(p[4] AS INT) ELSE 0 END, "
         "cast(CASE WHEN size(p) >= 6 THEN try_cast(p[5] AS INT) ELSE 0 END AS DECIMAL(8,6))")


def _stamp_sql(year: int, month: int, day: int) -> str:
    return (f"try_make_timestamp_ntz(try_cast(p[{year}] AS INT), try_cast(p[{month}] AS INT), "
            f"try_cast(p[{day}] AS INT), {_TIME})")


def _parse_sql(value_sql: str) -> str:
    return (_PARSE_SQL.replace("{stamp_md}", _stamp_sql(2, 0, 1))
            .replace("{stamp_dm}", _stamp_sql(2, 1, 0))
            .replace("{stamp_iso}", _stamp_sql(0, 1, 2))
            .replace("{v}", value_sql))


def _column_sql(c: Column | str) -> str | None:
    """SQL text for a plain column name, else None."""
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    return None


def parse_timestamp_lenient(c: Column | str, forms: Sequence[str] | None = None) -> Column:
    """Date text as a zone-less timestamp; blank or unreadable text gives null.

    With the default forms (:data:`DATE_FORMS`) the text's shape is matched
    once and its digit fields are assembled with ``try_make_timestamp_ntz``
    (month first, else day first), which checks the calendar without
    throwing and keeps the wall-clock value exactly.  Other ``forms`` are
    tried in order with the pattern parser.
    """
    if forms is not None and tuple(forms) != DATE_FORMS:
        text = unicode_trim(c)
        attempts = [
            F.when(F.try_to_timestamp(text, F.lit(form)).isNotNull(),
                   F.to_timestamp_ntz(text, F.lit(form)))
            for form in forms
        ]
        return F.when(text != "", F.coalesce(*attempts))
    name = _column_sql(c)
    if name is not None:
        return F.expr(_parse_sql(name))
    # An arbitrary column expression: bind it to a lambda variable first.
    return _parse_with(_col(c))


def _parse_with(v: Column) -> Column:
    """The default parse of an arbitrary text column (slower to build)."""
    def from_parts(text: Column, parts: Column) -> Column:
        def part(i: int) -> Column:
            return F.element_at(parts, i).try_cast("int")

        n = F.size(parts)
        hour = F.when(n >= 5, part(4)).otherwise(F.lit(0))
        minute = F.when(n >= 5, part(5)).otherwise(F.lit(0))
        second = F.when(n >= 6, part(6)).otherwise(F.lit(0))
        time_ok = (hour < 24) & (minute < 60) & (second < 60)

        def stamp(year: Column, month: Column, day: Column) -> Column:
            return F.try_make_timestamp_ntz(year, month, day, hour, minute,
                                            second.cast("decimal(8,6)"))

        slashed = F.coalesce(stamp(part(3), part(1), part(2)), stamp(part(3), part(2), part(1)))
        iso = stamp(part(1), part(2), part(3))
        return (F.when(text.rlike(_SLASHED) & time_ok, slashed)
                .when(text.rlike(_ISO) & time_ok, iso))

    return let(unicode_trim(v),
               lambda text: let(F.split(text, "[/ :-]"), lambda parts: from_parts(text, parts)))


def unreadable_date(c: Column | str, forms: Sequence[str] | None = None) -> Column:
    """True where date text is present (not blank) but fits no form."""
    return let(parse_timestamp_lenient(c, forms),
               lambda ts: (unicode_trim(c) != "") & ts.isNull())


def parse_timestamp_strict(c: Column | str, forms: Sequence[str] | None = None,
                           what: str = "date") -> Column:
    """Like :func:`parse_timestamp_lenient`, but present text that fits no form
    fails the query.  Null or blank text gives null."""
    name = _column_sql(c) if forms is None else None
    if name is not None:  # one expression from SQL text, parsed once per row
        trimmed = f"btrim({name}, {_sql_string(WHITE_SPACE)})"
        return F.expr(f"element_at(transform(array({_parse_sql(name)}), ts -> CASE WHEN {trimmed} != '' AND ts IS NULL "
                      f"THEN raise_error(concat({_sql_string(f'unreadable {what}: ')}, {name})) ELSE ts END), 1)")
    raw = _col(c)
    return let(parse_timestamp_lenient(c, forms), lambda ts: (
        F.when((unicode_trim(raw) != "") & ts.isNull(),
               F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw)))
        .otherwise(ts)))


def cast_timestamps(df, strict: Sequence[str] = ("order_date",),
                    lenient: Sequence[str] = ("shipped_date",)):
    """Re-type date columns read back from a store as zone-less timestamps.

    Text columns are parsed (``strict`` ones fail on unreadable text,
    ``lenient`` ones give null); timestamp columns are cast to
    ``timestamp_ntz``, which keeps an NTZ value as it is.
    """
    from pyspark.sql.types import StringType
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for name in list(strict) + list(lenient):
        if name not in types:
            continue
        if isinstance(types[name], StringType):
            expr = (parse_timestamp_strict(name, what=name.replace("_", " ")) if name in strict
                    else parse_timestamp_lenient(name))
        else:
            expr = F.col(name).cast("timestamp_ntz")
        out = out.withColumn(name, expr)
    return out


def month_name(c: Column | str) -> Column:
    """Full English month name, like 'January'."""
    return F.date_format(_col(c), "MMMM")
