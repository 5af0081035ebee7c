"""Parse nested attributes stored as Python-literal text.

Catalog cells such as ``{'id': 1, 'name': "O'Neil", 'poster_path': None}`` are
Python ``repr`` output, not JSON.  Spark's JSON reader already accepts single
quotes, but a bare ``None``/``True``/``False`` or a ``\\xNN`` escape makes the
whole cell unreadable.  ``repair_literal`` rewrites exactly those tokens, and
only outside quoted strings, with ``regexp_replace`` so the work stays in the
JVM; ``from_json`` then does the parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Python literal words and their JSON spellings.
_WORDS = {"None": "null", "True": "true", "False": "false"}

# A quoted string in either quote style, backslash escapes allowed.
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""


def _word_pattern(word: str) -> str:
    """Regex matching, from the end of the previous match, a run of quoted
    strings and other text followed by ``word`` outside any quotes.

    Group 1 is the run, so replacing with ``$1<json word>`` rewrites only the
    unquoted occurrence.
    """
    head, tail = word[0], word[1:]
    return (
        r"\G((?:" + _QUOTED + r"|[^'\"" + head + r"]|" + head + r"(?!" + tail + r"\b))*+)"
        + r"\b" + word + r"\b"
    )


# A \xNN escape not preceded by an escaped backslash.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"

# The start of a \UNNNNNNNN escape, likewise; Python writes characters beyond
# U+FFFF so when they don't print.
_WIDE_ESCAPE = r"(?<=(?<!\\)(?:\\\\){0,50})\\U(?=00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{4})"

# Options for from_json: keep the reader's defaults for quotes, accept other
# backslash escapes such as \' inside single-quoted text.
_JSON_OPTIONS = {"allowBackslashEscapingAnyCharacter": "true"}


# Any token that needs a rewrite; cells without one skip the rewrites.
_NEEDS_REPAIR = r"None|True|False|\\x|\\U"


def _wide_characters(text: Column) -> Column:
    """Put the characters themselves for eight-digit escapes, which JSON lacks."""
    parts = F.split(text, _WIDE_ESCAPE)
    rest = F.transform(
        F.slice(parts, F.lit(2), F.size(parts)),
        lambda x: F.concat(F.decode(F.unhex(F.substring(x, 1, 8)), "UTF-32"), F.substr(x, F.lit(9))),
    )
    return F.when(text.contains("\\U"), F.concat(parts[0], F.array_join(rest, ""))).otherwise(text)


def repair_literal(c: Column | str) -> Column:
    """Rewrite Python-only tokens of a literal cell so that it reads as JSON.

    The rewrites run only on cells that contain one of the tokens at all, so
    the common cell costs one quick scan instead of four regex passes.
    """
    cell = F.col(c) if isinstance(c, str) else c
    out = _wide_characters(cell)
    for word, json_word in _WORDS.items():
        out = F.regexp_replace(out, _word_pattern(word), "$1" + json_word)
    out = F.regexp_replace(out, _HEX_ESCAPE, r"$1\\u00$2")
    return F.when(cell.rlike(_NEEDS_REPAIR), out).otherwise(cell)


def parse_literal(c: Column | str, schema: DataType, repair: bool = True) -> Column:
    """Parse literal text into ``schema``; malformed cells, and cells with text
    behind the literal, give NULL."""
    text = repair_literal(c) if repair else (F.col(c) if isinstance(c, str) else c)
    # The reader stops behind the first value, so it gets the cell between two fields: junk keeps it from the second.
    around = StructType([StructField("cell", schema), StructField("end", IntegerType())])
    read = F.from_json(F.concat(F.lit('{"cell": '), text, F.lit(', "end": 1}')), around, _JSON_OPTIONS)
    return F.when(read["end"] == 1, read["cell"])


STRING_MAP = MapType(StringType(), StringType())


def parse_map(c: Column | str, repair: bool = True) -> Column:
    """Parse an object cell into ``map<string,string>``; ``None`` values are NULL."""
    return parse_literal(c, STRING_MAP, repair)


def list_of(*fields: str) -> ArrayType:
    """Schema of a list of objects whose fields are read as text."""
    return ArrayType(StructType([StructField(f, StringType()) for f in fields]))


# Element schemas of the catalog's nested lists.
GENRES = list_of("id", "name")
COMPANIES = list_of("name", "id")
COUNTRIES = list_of("iso_3166_1", "name")
KEYWORDS = list_of("id", "name")


def parse_list(c: Column | str, schema: ArrayType = GENRES, repair: bool = True) -> Column:
    """Parse a list cell into an array of structs; malformed cells, lone objects
    and lists with text behind them give NULL."""
    return parse_literal(c, schema, repair)


def joined_names(items: Column, field: str = "name", sep: str = ",") -> Column:
    """Join one field of a parsed list in list order, skipping NULL values.

    A NULL list gives NULL and an empty list the empty string.
    """
    return F.array_join(items.getField(field), sep)
