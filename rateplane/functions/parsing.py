"""Parsing of the feeds' locale-formatted text into typed columns.

The feeds publish headerless ``;``-separated UTF-8 lines with eight fields::

    date;code;type;symbol;buy_rate;sell_rate;buy_parity;sell_parity

Dates are day-first, codes are zero-padded digits and numbers use ``.`` for
thousands and ``,`` as the decimal point (``16.380,50000000``).  Every helper
returns a Spark ``Column`` so that parsing stays in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateplane.schemas import RATE_TYPE

# Patterns end in \z: $ would also match before a final line end.

# Number of ';' separated fields in a feed line.
FIELD_COUNT = 8
# Positions (0-based) of the fields in a feed line.
DATE_FIELD, CODE_FIELD, TYPE_FIELD, SYMBOL_FIELD = 0, 1, 2, 3
RATE_FIELDS = (4, 5, 6, 7)

# Day-first dates, with or without zero padding: 03/06/2025 or 3/6/2025.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "d/M/yyyy"
# A currency code in a feed line: ASCII digits, leading zeros allowed.
CODE_SHAPE = r"^[0-9]+\z"
# A locale number: digits and grouping dots, optionally a comma and decimals.
NUMBER_SHAPE = r"^[0-9.]+(,[0-9]+)?\z"
# A loosely written decimal number, as accepted when coercing codes.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Leading and trailing Unicode white space (Java regex, Unicode classes on).
EDGE_WHITE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"
# Bytes that do not make a payload: space, tab, CR and LF.
PAYLOAD_BYTE = r"[^ \t\r\n]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Removes leading and trailing Unicode white space; nulls stay null."""
    return F.regexp_replace(_col(c), EDGE_WHITE_SPACE, "")


def text_or_null(c) -> Column:
    """An empty field becomes null; anything else is kept exactly."""
    c = _col(c)
    return F.when(c != "", c)


def parse_locale_number(c) -> Column:
    """``1.234,5`` -> 1234.500000 as decimal(15,6), rounded half away from zero.

    Null when the text is empty, is not digits and dots optionally followed by
    a comma and digits, or reaches 10^9 after rounding.
    """
    c = _col(c)
    plain = F.translate(F.regexp_replace(c, r"\.", ""), ",", ".")
    return F.when(c.rlike(NUMBER_SHAPE), plain.try_cast(RATE_TYPE))


def parse_dayfirst_date(c) -> Column:
    """``dd/MM/yyyy`` or ``d/M/yyyy`` naming a real calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, DATE_FORMAT))


def parse_code(c) -> Column:
    """A feed's currency code: digits only (zero padding allowed), else null."""
    c = _col(c)
    return F.when(c.rlike(CODE_SHAPE), c.try_cast("int"))


def coerce_int(c) -> Column:
    """Any text to int the lenient way: ``'0061'`` -> 61, ``'220.7'`` -> 220.

    White space is trimmed; an optional sign and fraction are allowed and the
    fraction is dropped toward zero.  Empty, non-numeric or out-of-range text
    gives null.
    """
    t = unicode_trim(_col(c).cast("string"))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(DECIMAL_SHAPE), whole.try_cast("int"))


def body_has_payload(body) -> Column:
    """True when a fetched body holds a byte other than space, tab, CR or LF."""
    body = _col(body)
    return body.isNotNull() & body.cast("string").rlike(PAYLOAD_BYTE)


def body_is_utf8(body) -> Column:
    return F.is_valid_utf8(_col(body).cast("string"))


def body_text(body) -> Column:
    """The body as text, without a leading UTF-8 byte-order mark."""
    return F.regexp_replace(_col(body).cast("string"), r"^\x{FEFF}", "")


def body_lines(body) -> Column:
    """The body's lines as an array: split at LF, a preceding CR dropped."""
    return F.transform(F.split(body_text(body), "\n", -1),
                       lambda line: F.regexp_replace(line, r"\r\z", ""))


def line_is_blank(line) -> Column:
    return _col(line).rlike(r"^[ \t]*\z")


def line_fields(line) -> dict:
    """Typed fields of one feed line; each is null when its text is invalid."""
    parts = F.split(_col(line), ";", -1)
    out = {
        "data_fechamento": parse_dayfirst_date(parts[DATE_FIELD]),
        "moeda_codigo": parse_code(parts[CODE_FIELD]),
        "moeda_tipo": text_or_null(parts[TYPE_FIELD]),
        "moeda_descricao": text_or_null(parts[SYMBOL_FIELD]),
    }
    for name, pos in zip(("taxa_compra", "taxa_venda", "paridade_compra", "paridade_venda"),
                         RATE_FIELDS):
        out[name] = parse_locale_number(parts[pos])
    return out


def line_is_good(line) -> Column:
    """True when a line has eight fields, a real date, a digit code and valid rates.

    Rates may be empty (null); a non-empty rate must parse.
    """
    line = _col(line)
    parts = F.split(line, ";", -1)
    ok = (F.size(parts) == FIELD_COUNT) \
        & parse_dayfirst_date(parts[DATE_FIELD]).isNotNull() \
        & parse_code(parts[CODE_FIELD]).isNotNull()
    for pos in RATE_FIELDS:
        ok = ok & ((parts[pos] == "") | parse_locale_number(parts[pos]).isNotNull())
    return F.coalesce(ok, F.lit(False))
