"""Parsers for the JSON body of a catalog page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names and Spark types of each listing in the mods.listItems array.
LISTING_FIELD_TYPES = {
    "itemId": "string",
    "price": "string",
    "itemSoldCntShow": "string",
    "name": "string",
    "inStock": "boolean",
    "discount": "string",
    "ratingScore": "string",
    "review": "string",
}

_LISTING_SCHEMA = (
    "struct<"
    + ", ".join(f"{key}: {dtype}" for key, dtype in LISTING_FIELD_TYPES.items())
    + ">"
)
_STRING_KEYS_PATTERN = "|".join(
    key for key, dtype in LISTING_FIELD_TYPES.items() if dtype == "string"
)
_UNQUOTED_NUMBER_PATTERN = rf'("(?:{_STRING_KEYS_PATTERN})"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
_REFORMATTABLE_NUMBER_PATTERN = r":\s*+(?:-|[0-9]++[.eE])"
_NESTED_VALUE_PATTERN = rf'"(?:{_STRING_KEYS_PATTERN})"\s*+:\s*+[\[{{]'
_QUOTING_ESCAPE_PATTERN = r'\\(?:["\\]|u0022)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_complete_json(body: Column) -> Column:
    """Check whether the body is exactly one JSON value; false for null.

    Spark's parsers stop after the first value and ignore trailing content. Only a single value is valid
    both as an object member and as the sole element of an array, so the body is parsed both ways.
    """
    as_member = F.from_json(
        F.concat(F.lit('{"body":'), body, F.lit(',"end":true}')),
        "end boolean",
        _STRICT_JSON_OPTIONS,
    )
    array_length = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return as_member["end"].isNotNull() & array_length.eqNullSafe(1)


def parse_listings_strict(body: Column) -> Column:
    """Validate and parse the listings of a well-formed page in a single pass; return null on any irregularity.

    The body is parsed as the first of two array elements. The second is a sentinel holding the body's hash. The body
    cannot contain its own hash, so finding the sentinel in that position shows that the body was exactly one value.
    """
    body_hash = F.xxhash64(body)
    wrapped_json = F.concat(
        F.lit('{"parts":['),
        _prepare_for_single_parse(body),
        F.lit(',{"seal":'),
        body_hash,
        F.lit("}]}"),
    )
    schema = f"parts array<struct<mods: struct<listItems: array<{_LISTING_SCHEMA}>>, seal: long>>, flaw string"
    parsed = F.from_json(
        wrapped_json,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flaw"},
    )

    def extract_listings_if_valid(page: Column) -> Column:
        is_valid = (
            page["flaw"].isNull()
            & (F.get(page["parts"], 1)["seal"] == body_hash)
            & ~body.contains('"parts"')
        )
        return F.when(is_valid, page["parts"][0]["mods"]["listItems"])

    # Bind the result to a lambda variable so that from_json is evaluated once, however often it is referenced.
    return F.transform(F.array(parsed), extract_listings_if_valid)[0]


def parse_listings_lenient(body: Column) -> Column:
    """Parse the listings from any valid JSON body; return null if it has no array at ``mods.listItems``.

    Elements are parsed individually, because a non-object element would null out a typed array, and quoting numbers
    would alter the contents of nested objects and arrays.
    """

    def parse_variants(element: Column) -> Column:
        is_object = element["unescaped"].startswith('{"')
        return F.array(
            *(
                F.from_json(F.when(is_object, element[variant]), _LISTING_SCHEMA)
                for variant in ("sent", "quoted")
            )
        )

    def merge_variants(parsed: Column) -> Column:
        original, quoted = parsed[0], parsed[1]
        is_nested = {
            key: original[key].cast("string").rlike(r"^[\[{]")
            for key in LISTING_FIELD_TYPES
        }
        return F.struct(
            *(
                F.when(is_nested[key], original[key]).otherwise(quoted[key]).alias(key)
                for key in LISTING_FIELD_TYPES
            )
        )

    # When read as strings, an object and a JSON-encoded string look identical unless escaped quotes are replaced first.
    variants = {
        "sent": body,
        "quoted": _quote_numbers(body),
        "unescaped": F.regexp_replace(body, _QUOTING_ESCAPE_PATTERN, "_"),
    }
    elements = F.arrays_zip(
        *(
            _extract_raw_elements(text).alias(variant)
            for variant, text in variants.items()
        )
    )
    return F.transform(F.transform(elements, parse_variants), merge_variants)


def _quote_numbers(body: Column) -> Column:
    """Quote numbers in string fields to preserve their original text; Spark would reformat 1299.50 as "1299.5"."""
    return F.regexp_replace(body, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')


def _prepare_for_single_parse(body: Column) -> Column:
    return F.when(~body.rlike(_REFORMATTABLE_NUMBER_PATTERN), body).when(
        ~body.rlike(_NESTED_VALUE_PATTERN), _quote_numbers(body)
    )


def _extract_raw_elements(body: Column) -> Column:
    return F.from_json(
        body, "mods struct<listItems: array<string>>", _STRICT_JSON_OPTIONS
    )["mods"]["listItems"]
