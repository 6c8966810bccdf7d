"""Text rules for wire payloads.

All of these are JVM-side expressions (no Python UDF), so they stay inside whole-stage
codegen and run at scan speed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its separating comma, matched left to right: runs of characters
# that are neither a comma nor a double quote, and quoted segments, which may hold
# commas. A segment whose closing quote never comes runs to the end of the line. A
# doubled quote inside a quoted field reads as two adjacent segments, so it never ends
# the field. The line gets a leading comma so that every match is non-empty. Possessive
# repeats never step back, so the length of a field is not limited by the matcher's stack.
_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'


# The well-formed byte sequences of UTF-8, one byte per character.
_UTF8 = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def utf8_text(value: Column) -> Column:
    """Binary payload as UTF-8 text; each invalid byte becomes U+FFFD.

    Spark's own repair writes one U+FFFD for a character that is cut off, however many of
    its bytes are there, so payloads with invalid bytes are repaired byte by byte.
    """
    text = value.cast("string")
    latin = F.decode(value, "ISO-8859-1")
    # Each match is a well-formed stretch and the invalid byte after it.
    mended = F.regexp_replace(latin, F.lit(rf"\G((?:{_UTF8})*+)[\x80-\xFF]"), F.lit("$1\u00ef\u00bf\u00bd"))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def csv_fields(text: Column) -> Column:
    """Raw fields of a CSV line, split at commas outside double quotes.

    Fields keep their quote characters; ``unquote_field`` removes them. A null line
    gives a null array, an empty line one empty field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def unquote_field(field: Column) -> Column:
    """Value of a raw CSV field: a quoted field loses its quotes and each doubled quote
    stands for one; an unclosed quote runs to the end. Unquoted fields are unchanged.

    After the opening quote every doubled quote reads as one quote, also when it
    follows a closing quote (``"a" ""b"`` gives ``a "b``), and any other quote only
    closes or reopens a quoted stretch.
    """
    # After the opening quote, a doubled quote is one quote and any other quote only
    # opens or closes a quoted stretch.
    rest = F.substring(field, 2, 1 << 30)
    return F.when(field.startswith('"'), F.regexp_replace(rest, F.lit('"("?)'), F.lit("$1"))).otherwise(field)


def is_one_json_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object, with only white space around it.

    JSON readers stop after the first value. Wrapped in brackets the whole text must parse
    as one element, and wrapped in braces as one member, so nothing can follow the object.
    """
    starts = F.btrim(text, F.lit(" \t\r\n")).startswith("{")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"_":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(starts & alone & whole, F.lit(False))


def nonempty(text: Column) -> Column:
    """Null for an empty string, the value otherwise."""
    return F.when(text != "", text)


def strip_legacy_quotes(text: Column) -> Column:
    """Undo the quoting that older decoders left on agents: a value that starts and
    ends with a double quote loses both, and each doubled quote inside becomes one."""
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)
