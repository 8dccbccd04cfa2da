"""Strict JSON parsing and lightweight editing using Spark's built-in parser.

`from_json` alone is too permissive for feeds with truncated or concatenated records: it ignores
content after the first value, accepts single quotes, does not distinguish quoted from unquoted
values, and reformats its output. The expressions in this module work around these limitations.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from verandah.functions.evaluation import let, prefix_scan
from verandah.functions.text import matches

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Key of the wrapper added around the input before parsing. Randomised so input cannot spoof it.
_WRAPPER_KEY = f"frame_{uuid.uuid4().hex}"
# Matches everything after a string's opening quote, up to and including the closing quote.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_STRING = f'"{_STRING_REST}'
_FLAT_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[\]}}]'
_SHALLOW_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{_FLAT_CONTAINER})*+[\]}}]'
_UP_TO_COMMA = rf'(?:[^",\[{{]++|{_STRING}|{_SHALLOW_CONTAINER}|[\[{{])++'
# Captures a member's key and colon (group 1) and its value (group 2).
_MEMBER = rf"(?s)\A({_STRING}\s*+:)\s*+(.*+)"
_WHITE_SPACE = " \t\r\n"
_STRING_MARKER = "~"
# Numbers that the parser reformats when reading them as strings: all except plain integers.
_REFORMATTED_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"


def parse_strict(text: Column, fields_ddl: str) -> Column:
    """Parse one complete JSON object using `fields_ddl` (`name: type, ...`) in a single pass.

    Returns null for any other input, or if any field has a type mismatch.
    """
    return let(
        _parse_with_sentinel(text, f"{fields_ddl},"),
        lambda item: item.dropFields(_WRAPPER_KEY),
    )


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    return _parse_with_sentinel(text, "").isNotNull()


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse like `parse_strict`, but set mistyped object or array fields to null.

    All other fields must be strings or variants, which accept any value. The few inputs with a
    type mismatch are reparsed level by level, using only the last value of a duplicate key.
    """
    schema = StructType.fromDDL(f"struct<{fields_ddl}>")
    marked = F.when(is_object(text), _mark_values(_trim_whitespace(text)))
    return F.coalesce(parse_strict(text, fields_ddl), _parse_nested(marked, schema))


def array_objects(text: Column) -> Column:
    """Return the raw elements of one complete JSON array, replacing non-objects with null.

    Returns null for any other input.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',["{_WRAPPER_KEY}"]]'))

    def extract_elements(items: Column) -> Column:
        is_complete = (F.array_size(items) == 2) & (
            F.get(items, 1) == F.array(F.lit(_WRAPPER_KEY))
        )
        return F.when(
            is_complete, _split_top_level(text, F.array_size(F.get(items, 0)))
        )

    raw_elements = let(
        F.from_json(wrapped, "array<array<string>>", _STRICT_OPTIONS), extract_elements
    )
    return F.transform(
        raw_elements, lambda element: F.when(element.startswith("{"), element)
    )


def members(text: Column) -> Column:
    """Map each key in valid JSON to its last raw value. Returns null for non-objects."""

    def build_entry(key: Column, member: Column) -> Column:
        return F.struct(
            key.alias("key"), F.regexp_extract(member, _MEMBER, 2).alias("value")
        )

    entries = F.zip_with(F.json_object_keys(text), _raw_members(text), build_entry)
    return F.map_from_entries(deduplicate_entries(entries))


def extract_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the last value of each named key in valid JSON as a struct; null for non-objects.

    Strings are returned in `content`. Other non-null values are returned as raw JSON in `bare`.
    """

    def wrap_member(member: Column) -> Column:
        key, value = (F.regexp_extract(member, _MEMBER, group) for group in (1, 2))
        content = F.concat(F.lit('{"content":'), value, F.lit("}"))
        bare = F.to_json(F.struct(value.alias("bare")))
        is_string_or_null = member.endswith('"') | member.endswith("null")
        return F.concat(key, F.when(is_string_or_null, content).otherwise(bare))

    fields_ddl = ", ".join(
        f"`{name}`: struct<content: string, bare: string>" for name in names
    )
    rewritten = _join_members(F.transform(_raw_members(text), wrap_member))
    return F.from_json(rewritten, f"struct<{fields_ddl}>")


def value_type(value: Column, string_prefix: str = '"') -> Column:
    """Classify a JSON value as string, integer, decimal, boolean, object, array or null."""
    return (
        F.when(value.isNull() | (value == "null"), "null")
        .when(value.startswith(string_prefix), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(matches(value, "-?[0-9]+"), "integer")
        .otherwise("decimal")
    )


def member_types(text: Column, member: str) -> Column:
    """Return `(key, type)` entries for the object under `member` in a complete JSON object."""
    fields_ddl = f"`{member}`: map<string,string>"
    # Marking every quote after a colon is much cheaper than distinguishing values from keys. If
    # such a quote closes a string, the marker invalidates the JSON and we fall back to full marking.
    fast_path = parse_strict(
        F.regexp_replace(text, r':\s*+"', f"$0{_STRING_MARKER}"), fields_ddl
    )
    member_map = F.coalesce(fast_path, parse_object(_mark_values(text), fields_ddl))[
        member
    ]
    return F.transform(
        deduplicate_entries(F.map_entries(member_map)),
        lambda e: F.struct(
            e["key"].alias("key"), value_type(e["value"], _STRING_MARKER).alias("type")
        ),
    )


def deduplicate_entries(parsed_entries: Column) -> Column:
    """Deduplicate an array of `(key, value)` entries, keeping the last entry for each key."""

    def keep_last_per_key(entries: Column) -> Column:
        positions = F.transform(
            entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"))
        )
        last_positions = let(
            F.sort_array(positions),
            lambda ordered: F.filter(
                ordered, lambda e, i: ~e["key"].eqNullSafe(F.get(ordered, i + 1)["key"])
            ),
        )
        return F.transform(
            last_positions, lambda position: F.get(entries, position["at"])
        )

    def deduplicate_if_needed(entries: Column) -> Column:
        has_duplicates = F.array_size(F.array_distinct(entries["key"])) < F.array_size(
            entries
        )
        return F.when(has_duplicates, keep_last_per_key(entries)).otherwise(entries)

    return let(parsed_entries, deduplicate_if_needed)


def may_be_respelt(parsed_text: Column) -> Column:
    """Check whether the text may be a number, array or object that the parser reformatted."""
    return F.rlike(parsed_text, F.lit(r'\A(?:-?\d+\.\d|0\z|"?-?Infinity|[\[{])'))


def quote_leading_numbers(text: Column) -> Column:
    """Quote a number at the start of an array so that `1.50` is not read as `1.5`."""
    prefix_pattern = rf'(?:[^"\[]++|{_STRING}|\[(?!\s*+(?:{_REFORMATTED_NUMBER})))*+\['
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})\s*+({_REFORMATTED_NUMBER})", '$1"$2"'
    )


def with_members(
    text: Column, verbatim_keys: Sequence[str] = (), **updates: Column
) -> Column:
    """Upsert `updates` into a valid JSON object and return it as a single line.

    Existing values keep their formatting, except for line breaks. Members in `verbatim_keys`
    that contain line breaks are encoded as strings to preserve them.
    """

    def format_entry(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        needs_quoting = name.isin(list(verbatim_keys)) & value.rlike(r"[\r\n]")
        return _format_member(
            name, F.when(needs_quoting, literal(value)).otherwise(value)
        )

    updates_struct = F.struct(*(value.alias(name) for name, value in updates.items()))
    updates_json = F.to_json(updates_struct, {"ignoreNullFields": "false"})
    retained_entries = F.filter(
        F.map_entries(members(text)), lambda entry: ~entry["key"].isin(*updates)
    )
    update_pattern = "|".join(updates)
    verbatim_pattern = "|".join(verbatim_keys)
    needs_rewrite = text.rlike(
        rf'"(?:(?:{update_pattern})"\s*+:|(?:{verbatim_pattern})"\s*+:\s*+[\[{{])'
    )
    # Keys may also contain Unicode escapes.
    needs_rewrite |= text.contains("\\u00") & text.rlike(r"\\u00[4-7]")
    existing = F.when(
        needs_rewrite, F.array_join(F.transform(retained_entries, format_entry), ",")
    ).otherwise(_strip_brackets(text))
    return _join_members(
        F.array_remove(
            F.array(
                _trim_whitespace(strip_line_breaks(existing)),
                _strip_brackets(updates_json),
            ),
            "",
        )
    )


def literal(value: Column) -> Column:
    """Serialise a value as JSON text; a null value becomes `null`."""
    return _strip_brackets(F.to_json(F.array(value)))


def build_object(*pairs: tuple[Column, Column]) -> Column:
    """Build a JSON object from (key, JSON text) pairs, allowing keys to vary by row."""
    return _join_members(F.array(*(_format_member(name, text) for name, text in pairs)))


def strip_line_breaks(text: Column) -> Column:
    """Replace line breaks with spaces. In valid JSON they can only occur between tokens."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def _parse_with_sentinel(text: Column, fields_ddl: str) -> Column:
    """Parse the text as an array's first element, using a trailing sentinel to check completeness."""

    def unwrap_if_complete(parsed: Column) -> Column:
        items = parsed[_WRAPPER_KEY]
        is_complete = (
            F.isnull(parsed["flaw"])
            & (F.array_size(items) == 2)
            & F.get(items, 1)[_WRAPPER_KEY]
        )
        return F.when(is_complete, F.get(items, 0))

    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":['), text, F.lit(f',{{"{_WRAPPER_KEY}":true}}]}}')
    )
    schema = f"{_WRAPPER_KEY} array<struct<{fields_ddl} {_WRAPPER_KEY}: boolean>>, flaw string"
    return let(F.from_json(wrapped, schema, _STRICT_OPTIONS), unwrap_if_complete)


def _parse_nested(marked: Column, kind: DataType) -> Column:
    """Recursively convert parser output from valid JSON with marked strings to the type `kind`."""
    if isinstance(kind, ArrayType):
        elements = F.from_json(F.when(marked.startswith("["), marked), "array<string>")
        return F.transform(
            elements, lambda element: _parse_nested(element, kind.elementType)
        )
    object_json = F.when(marked.startswith("{"), marked)
    if isinstance(kind, MapType):
        values = F.from_json(object_json, "map<string,string>")
        return F.transform_values(
            values, lambda _, value: _parse_nested(value, kind.valueType)
        )
    if isinstance(kind, StructType):

        def parse_fields(values: Column) -> Column:
            fields = [
                _parse_nested(values[f.name], f.dataType).alias(f.name) for f in kind
            ]
            return F.when(values.isNotNull(), F.struct(fields))

        fields_ddl = ", ".join(
            f"`{name}`: string" for name in (*kind.names, _WRAPPER_KEY)
        )
        return let(F.from_json(object_json, f"struct<{fields_ddl}>"), parse_fields)
    unmarked = F.regexp_replace(marked, _string_value_pattern(_STRING_MARKER), "$1$2")
    content = F.substr(marked, F.lit(len(_STRING_MARKER) + 1))
    if isinstance(kind, VariantType):
        content = content.cast(kind)
        unmarked = F.try_parse_json(unmarked)
    return F.when(marked.startswith(_STRING_MARKER), content).otherwise(unmarked)


def _mark_values(text: Column) -> Column:
    """Prefix each string value with a marker so it can be identified as quoted after parsing."""
    return F.regexp_replace(text, _string_value_pattern(""), f"$1{_STRING_MARKER}$2")


def _string_value_pattern(marker: str) -> str:
    """Build a regex capturing the text up to each string value's marker and the rest of the value."""
    return rf'\G((?:[^"]++|{_STRING}(?=\s*+:))*+"){marker}({_STRING_REST})'


def _raw_members(text: Column) -> Column:
    return _split_top_level(text, F.array_size(F.json_object_keys(text)))


def _split_top_level(container: Column, count: Column) -> Column:
    """Split valid JSON into its `count` raw elements or members; null if `count` is null.

    A regex splits on commas outside strings and shallow containers. If that yields too many
    fragments, those from deeply nested containers are rejoined by tracking bracket depth.
    """

    def get_depth_delta(fragment: Column) -> Column:
        stripped = F.regexp_replace(fragment, _STRING, "")
        return F.length(F.translate(stripped, "]}", "")) - F.length(
            F.translate(stripped, "[{", "")
        )

    def append_delimiter(fragment: Column, depth: Column) -> Column:
        # Valid JSON never contains NUL, so it is a safe placeholder for top-level commas.
        return F.concat(fragment, F.when(depth > 0, ",").otherwise("\0"))

    def merge_fragments(fragments: Column) -> Column:
        depths = prefix_scan(
            F.transform(fragments, get_depth_delta), lambda a, b: a + b
        )
        delimited = F.zip_with(fragments, depths, append_delimiter)
        rejoined = F.slice(F.split(F.array_join(delimited, ""), "\0"), 1, count)
        return F.when(F.array_size(fragments) == count, fragments).when(
            count.isNotNull(), rejoined
        )

    fragments = F.regexp_extract_all(
        _trim_whitespace(_strip_brackets(_trim_whitespace(container))),
        F.lit(_UP_TO_COMMA),
        0,
    )
    return F.transform(let(fragments, merge_fragments), _trim_whitespace)


def _trim_whitespace(text: Column) -> Column:
    return F.trim(text, F.lit(_WHITE_SPACE))


def _strip_brackets(bracketed: Column) -> Column:
    # Counting bytes is much faster than counting characters.
    stripped = let(
        bracketed.cast("binary"),
        lambda data: F.substr(data, F.lit(2), F.length(data) - 2),
    )
    return stripped.cast("string")


def _format_member(name: Column, text: Column) -> Column:
    return F.concat(literal(name), F.lit(":"), text)


def _join_members(parts: Column) -> Column:
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))
