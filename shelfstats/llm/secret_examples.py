"""Synthetic labeled findings for bootstrapping a secret filter until a team has its own triaged findings.

All values are generated from hashes of the row number. None is or ever was a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm.secret_scan import DICTIONARY

_KEY_KINDS = ("hex", "base64", "capitals", "issued")
_PASSWORD_KINDS = ("password", "password", "passphrase", "symbols")
_NON_SECRET_KINDS = (
    "identifier",
    "placeholder",
    "number",
    "file",
    "sentence",
    "literal",
)
_ALL_CONTEXT_KINDS = ("credential", "told", "setting", "checksum", "prose")
_ALL_PATH_KINDS = ("plain", "plain", "settings", "test")

# Each case is (value kinds, preceding context kinds, path kinds, is_secret).
_CASES = (
    (_KEY_KINDS, ("credential",), _ALL_PATH_KINDS, True),
    ((*_KEY_KINDS, "uuid"), ("credential", "told", "url"), _ALL_PATH_KINDS, True),
    (_KEY_KINDS, ("setting",), _ALL_PATH_KINDS, True),
    (("issued", "issued", "pem"), _ALL_CONTEXT_KINDS, _ALL_PATH_KINDS, True),
    (_PASSWORD_KINDS, ("credential",), ("plain", "settings"), True),
    (("password", "symbols"), ("credential", "url"), ("plain", "settings"), True),
    (("word", "words", "short"), ("quoted password",), ("plain", "settings"), True),
    (("password",), ("credential", "url"), ("test",), False),
    (("password", "hex", "base64"), ("example",), _ALL_PATH_KINDS, False),
    (
        ("hex", "base64", "capitals", "uuid"),
        ("checksum", "prose"),
        _ALL_PATH_KINDS,
        False,
    ),
    (
        _NON_SECRET_KINDS,
        (*_ALL_CONTEXT_KINDS, "credential", "url"),
        _ALL_PATH_KINDS,
        False,
    ),
    (
        _NON_SECRET_KINDS,
        ("credential", "credential", "quoted password"),
        _ALL_PATH_KINDS,
        False,
    ),
    (("word",), ("heading", "heading", "told", "checksum"), _ALL_PATH_KINDS, False),
    (
        (*_NON_SECRET_KINDS, "word", "short", "uuid", "password", "symbols"),
        ("setting", "prose"),
        _ALL_PATH_KINDS,
        False,
    ),
)
_PATHS_BY_KIND = {
    "plain": ["", "web", "forum", "src/client.py", "lib/upload.js", "notes.txt"],
    "settings": [
        ".env",
        "config/production.yml",
        "app/settings.py",
        "deploy/main.tfvars",
    ],
    "test": [
        "tests/test_login.py",
        "spec/user.rb",
        "docs/setup.md",
        "examples/demo.js",
    ],
}
_NAMES_BY_CONTEXT = {
    "credential": [
        "token",
        "TOKEN",
        "api_key",
        "apiKey",
        "client_secret",
        "password",
        "DB_PASS",
        "auth",
        "access-key",
    ],
    "setting": ["value", "x", "conn", "account", "SERVICE", "note", "title", "name"],
    "checksum": [
        "commit",
        "sha256",
        "md5",
        "checksum",
        "request_id",
        "ETag",
        "integrity",
        "public_key",
        "base64",
    ],
}
_ASSIGNMENTS = [' = "', '="', "=", ": ", "': '", '": "', " = '"]
_SYLLABLES = "an ber con de eau ing ke lich ment ou sch st th tion ung ve".split()


def generate_synthetic_findings(spark: SparkSession, n_rows: int = 8_000) -> DataFrame:
    """Generate deterministic findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    ids_df = spark.range(n_rows, numPartitions=2)

    def pick_kind(field_index: int) -> Column:
        options = F.get(
            F.array(*(_string_array(case[field_index]) for case in _CASES)),
            (F.col("id") % len(_CASES)).cast("int"),
        )
        return F.get(options, _random_int(F.size(options), f"kind {field_index}"))

    return ids_df.select(
        _select_by_kind(pick_kind(0), _build_value_columns()).alias("value"),
        F.concat(
            _random_word("far"),
            F.lit(" "),
            _select_by_kind(pick_kind(1), _build_context_columns()),
        ).alias("before"),
        F.concat(
            _pick(['" ', " ", "\n", ", ", '";\n'], "close"), _random_word("after")
        ).alias("after"),
        _select_by_kind(
            pick_kind(2),
            {kind: _pick(paths, "path") for kind, paths in _PATHS_BY_KIND.items()},
        ).alias("path"),
        (F.col("id") % len(_CASES))
        .isin([i for i, case in enumerate(_CASES) if case[3]])
        .alias("is_secret"),
    )


def _build_value_columns() -> dict[str, Column]:
    digest = F.sha2(F.col("id").cast("string"), 512)
    encoded = F.regexp_replace(F.base64(F.unhex(digest)), r"[\s=]", "")
    alphanumeric = F.translate(encoded, "+/", "")
    suffix = F.right(alphanumeric, 5 + _random_int(6, "tail"))
    key_body = _random_choice("case", alphanumeric, F.upper(alphanumeric))
    hexadecimal = F.left(digest, _pick(["24", "32", "40", "64"], "size").cast("int"))
    words = [_pick(DICTIONARY, f"word {index}") for index in range(4)]
    identifier = F.concat_ws("_", *words[:3])
    prefixes = ["AKIA", "AIza", "ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "eyJ"]
    placeholders = [
        "your_api_key_here",
        "changeme",
        "xxxxxxxxxxxxxxxxxxxx",
        "********",
        "${API_TOKEN}",
        "[SECRET]",
    ]
    placeholders += [
        "0000000000000000",
        "password",
        "os.environ[",
        "process.env.API_KEY",
        "get_token()",
        "required",
    ]
    return {
        "hex": _random_choice("case", hexadecimal, hexadecimal, F.upper(hexadecimal)),
        "base64": F.left(encoded, 20 + _random_int(45, "size")),
        "capitals": F.upper(F.left(alphanumeric, 20 + _random_int(13, "size"))),
        "issued": F.concat(
            _pick(prefixes, "prefix"), F.left(key_body, 16 + _random_int(40, "size"))
        ),
        "pem": F.concat(
            F.lit("-----BEGIN PRIVATE KEY-----\n"),
            encoded,
            F.lit("\n-----END PRIVATE KEY-----"),
        ),
        "password": _random_choice(
            "style",
            F.concat(
                F.initcap(_random_word("password")),
                _random_int(9_999, "digits"),
                _pick(["", "!", "#", "$"], "sign"),
            ),
            F.concat(_random_word("password"), _random_int(99, "digits")),
            F.concat(
                F.left(encoded, 7 + _random_int(8, "size")), _random_int(9, "digits")
            ),
        ),
        "passphrase": F.concat_ws(
            " ",
            *(
                F.concat(F.initcap(_random_word(salt)), _random_int(10, salt))
                for salt in "abc"
            ),
        ),
        "symbols": F.concat(
            F.left(alphanumeric, 2 + _random_int(8, "size")),
            _pick("&:;=<!%^*(", "sign"),
            suffix,
        ),
        "short": F.concat(
            F.left(alphanumeric, 2 + _random_int(3, "size")), _random_int(9, "digits")
        ),
        "words": F.concat_ws(" ", *map(_random_word, "abc")),
        "sentence": F.concat_ws(
            " ", _random_choice("case", words[0], F.initcap(words[0])), *words[1:]
        ),
        "literal": _pick(
            [
                "true",
                "False",
                "null",
                "None",
                "0",
                "42",
                "a",
                "no",
                "The",
                "str",
                "{",
                "[]",
            ],
            "literal",
        ),
        "uuid": F.regexp_replace(
            digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "number": F.left(
            F.translate(digest, "abcdef", "012345"), 6 + _random_int(14, "size")
        ),
        "identifier": _random_choice(
            "case", identifier, F.upper(identifier), F.concat(*map(F.initcap, words))
        ),
        "placeholder": _pick(placeholders, "placeholder"),
        "word": _random_choice(
            "case",
            _random_word("value"),
            F.upper(
                F.concat(
                    _random_word("value"),
                    _random_word("more"),
                    _random_word("yet more"),
                )
            ),
        ),
        "file": F.concat_ws(
            "/",
            *words[:3],
            _random_choice(
                "leaf", words[3], _random_int(99_999, "leaf").cast("string")
            ),
        ),
    }


def _build_context_columns() -> dict[str, Column]:
    assignments = {
        kind: F.concat(_pick(names, "name"), _pick(_ASSIGNMENTS, "sign"))
        for kind, names in _NAMES_BY_CONTEXT.items()
    }
    return assignments | {
        "checksum": F.concat(
            _pick(_NAMES_BY_CONTEXT["checksum"], "name"),
            _pick([*_ASSIGNMENTS, " ", ","], "sign"),
        ),
        "example": F.concat(
            _pick(["example ", "sample ", "dummy ", "a fake "], "marker"),
            assignments["credential"],
        ),
        "quoted password": F.concat(
            _pick(["password", "DB_PASS", "pwd"], "name"),
            _pick([' = "', "': '"], "sign"),
        ),
        "heading": F.concat(
            _pick(_NAMES_BY_CONTEXT["credential"], "name"), _pick([": ", " = "], "sign")
        ),
        "told": _pick(
            [
                "Authorization: Bearer ",
                "my key is ",
                "with the token ",
                "the secret was ",
            ],
            "phrase",
        ),
        "url": F.concat(
            _pick(["postgres://", "https://", "amqp://"], "scheme"),
            _random_word("user"),
            F.lit(":"),
        ),
        "prose": F.concat(
            _random_word("near"), _pick([" ", ", ", ". ", " (", ' "'], "gap")
        ),
    }


def _random_int(upper_bound: int | Column, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "id"), upper_bound).cast("int")


def _string_array(options: Sequence[str]) -> Column:
    return F.split(F.lit("|".join(options)), r"\|")


def _pick(options: Sequence[str], salt: str) -> Column:
    return F.get(_string_array(options), _random_int(len(options), salt))


def _random_choice(salt: str, *options: Column) -> Column:
    return F.get(F.array(*options), _random_int(len(options), salt))


def _random_word(salt: str) -> Column:
    return F.concat(*(_pick(_SYLLABLES, f"{salt} {index}") for index in range(3)))


def _select_by_kind(kind: Column, options: dict[str, Column]) -> Column:
    return F.get(
        F.array(*options.values()),
        (F.array_position(_string_array(list(options)), kind) - 1).cast("int"),
    )
