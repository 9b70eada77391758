"""Reading fields out of JSON text.

Every reader uses ``from_json``, so all of them agree on what a record says.  A
text counts only when it is one whole JSON value of the expected kind with
nothing after it.  The parser doesn't check that by itself: it keeps the fields
it read before the text was cut, and ignores what follows the value.  So each text
is read as the first of two array elements.  The second holds the text's own hash,
which no text can hold itself.  Only where that comes back has the parser read
exactly one value, up to its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard JSON only: no single-quoted strings and no NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_value(text: Column, schema: str) -> Column:
    """``text`` read as one JSON value of ``schema``, a struct or an array of strings; NULL when it is anything else.

    A struct comes with one more field, ``_end``.
    """
    mark = F.xxhash64(text).cast("string")
    if schema.startswith("struct<"):
        end, schema = F.concat(F.lit('{"_end":"'), mark, F.lit('"}')), schema.replace("struct<", "struct<_end:string,", 1)
    else:
        end = F.concat(F.lit('["'), mark, F.lit('"]'))
    read = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), f"array<{schema}>", STRICT_JSON)

    def first_of_two(values: Column) -> Column:
        last = F.get(values, F.lit(1))
        found = last["_end"] if schema.startswith("struct<") else F.get(last, F.lit(0))
        return F.when((F.size(values) == 2) & (found == mark), values[0])

    return F.element_at(F.transform(F.array(read), first_of_two), 1)


def typed_rows(df: DataFrame, schema: str, text: str = "payload", name: str = "_r", keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``text`` read once into the struct column ``name`` of ``schema``.

    The schema lists only the fields to read, and the parser skips everything
    else, such as long issue bodies.  Text that is not one JSON object gives
    NULL.  A field of an unexpected type is NULL while the other fields keep
    their values.  String fields receive numbers as text, and objects and
    arrays as JSON text.  The parse sits behind a one-element generator:
    predicates on the fields stay above it, where otherwise the optimizer would
    push them down and parse each record again for every field they read.
    Rows that already have the column ``name`` were read before and are taken as they are.
    """
    if name in df.columns:
        return df.select(*keep, name)
    return df.select(*keep, F.explode(F.array(whole_value(F.col(text), schema))).alias(name))


def field(record: Column, path: str) -> Column:
    """The field of a struct at a dotted ``path``."""
    for key in path.split("."):
        record = record[key]
    return record


def json_array(text: Column) -> Column:
    """The elements of a JSON array, each as JSON text; NULL when ``text`` is not an array."""
    return whole_value(text, "array<string>")


def has_key(record: Column, key: str) -> Column:
    """True when the JSON object ``record`` has ``key``, even with the value null."""
    return F.coalesce(F.array_contains(F.json_object_keys(record), key), F.lit(False))


# A string of a JSON text, or else a number.
_STRING_OR_NUMBER = r'''("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'''


def _with_numbers_as_strings(text: Column) -> Column:
    """A JSON text with quotes around its numbers, so that a parser keeps their characters.

    Control characters can't stand in valid JSON as they are.  One marks the place of
    each quote, and both of a string's marks go again.
    """
    marked = F.regexp_replace(text, F.lit(_STRING_OR_NUMBER), F.lit("$1\u0001$2\u0001"))
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def _several_spellings(value: Column) -> Column:
    """A number that JSON can write in several ways: it has a fraction or an exponent, or is zero."""
    # the comparison spares most texts the patterns: numbers begin with a character before the colon
    return (value < ":") & value.rlike("[.eE]|^-?0$") & value.rlike(r"^-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$")


def _maybe_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def needs_text(value: Column) -> Column:
    """True where :func:`scalar_text` looks at the record's text again."""
    return F.coalesce(_maybe_nested(value) | _several_spellings(value), F.lit(False))


def scalar_text(value: Column, text: Column, path: str) -> Column:
    """The scalar at ``path`` of the JSON ``text`` as the text spells it; NULL where an object or array stands.

    ``value`` is what a parse into a string gave.  That is right unless it starts
    like an object or array, or looks like a number that can be written in several
    ways.  Only such values need a second look at the record.
    """
    keys = path.split(".")

    def found(text: Column, kind: str) -> Column:
        schema = kind
        for key in reversed(keys):
            schema = f"struct<{key}:{schema}>"
        return field(F.from_json(text, schema, STRICT_JSON), path)

    nested = found(text, "array<string>").isNotNull() | found(text, "map<string,string>").isNotNull()
    return (
        F.when(_several_spellings(value), found(_with_numbers_as_strings(text), "string"))
        .when(~_maybe_nested(value), value)
        .when(~nested, value)
    )


def label_names(labels: Column) -> Column:
    """Names of an array of label structs in order, skipping those without a name;
    an empty array when there are no labels."""
    names = F.filter(F.transform(labels, lambda label: label["name"]), lambda name: name.isNotNull())
    return F.coalesce(names, F.array().cast("array<string>"))
