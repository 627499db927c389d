"""Detect and mask credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest, trained on labeled findings, scores each one by its length,
character transitions, dictionary coverage, path and surrounding words. The trees are compiled into one SQL expression,
so a scan runs in a single pass, with no Python on the executors and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.payload import PAYLOAD, unpack_payload, pack_payload
from shelfstats.sources.scratch import materialize

MASK = "[SECRET]"

# Words common in English, source code and placeholders. Generated keys rarely contain them.
DICTIONARY = """
    access account add all and api app application array auth base bearer buffer build cache change check class
    client code config connection context create data database default delete demo description dummy element enter
    env error event example factory fake false field file for format from function get goes handler header here home
    host http index info init input insert instance internal item java json key lib list load local log main manager
    max message method model module name new node none not null number object option output package page pass
    password path placeholder private process project public python read redacted replace request required response
    result sample secret server service session set setting share size some source src start state status storage
    string system table test text the this time todo token true type undefined update url user usr util value
    version view with word write xxx your
""".split()

_PASSWORD_WORDS = "(?i)pass(?!ag|en)|pwd"
_CREDENTIAL_WORDS = (
    f"{_PASSWORD_WORDS}|secret|token|key(?![a-z])|credential|auth(?!or\\b)|bearer"
)
_CHECKSUM_WORDS = r"(?i)commit|sha\d*\b|md5|hash|checksum|digest|etag|revision|uuid|(?<![a-z])id\b|integrity|public|base64"
_EXAMPLE_WORDS = (
    "(?i)(?<![\\w.@])(?:example|sample|dummy|fake|placeholder)(?![\\w@]|\\.\\w)"
)
_TEST_PATHS = (
    "(?i)(?<![a-z])(?:tests?|specs?|fixtures?|mocks?|examples?|samples?|docs?)(?![a-z])"
)
_SETTINGS_PATHS = "(?i)\\.(?:env|pem|ini|cfg|conf|properties|tfvars|ya?ml)$|config|settings|credentials"
# Prefixes of common providers' API keys, JSON Web Tokens and PEM blocks.
_PROVIDER_PREFIXES = "^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|eyJ|-----BEGIN)"

# Match a private key through its END line. If that is missing, match all the header and encoded lines that follow.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_LINE_SEPARATOR = r"""(?:\\[rn]|[\s"',+>#])*+"""
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END {_KEY_LABEL}"
    rf"""|(?:{_KEY_LINE_SEPARATOR}(?:[A-Za-z-]++: [^\n\\]*+|[\w+/=]{{16,}}+))*+(?:{_KEY_LINE_SEPARATOR}[\w+/=]++(?![^\r\n\\"']))?)"""
)
_URL_PREFIX = r"://[^\s:/@]*+:"
_ASSIGNMENT_PREFIX = r"[:=]=?>?[ \t]*+"
_NAME_END = r"""["']?[ \t]*+"""
# A lookbehind must have a bounded length. Values assigned to longer names still match as generic assignments.
_CREDENTIAL_NAME = r"(?i:pass|pwd|secret|token|key|credential|auth)[\w-]{0,24}"
_NOT_URL_OR_PRIVATE_KEY = r"""(?!//|["'`]?(?:[\w+]++://|-----BEGIN ))"""
_BASE64_PADDING = (
    rf"""(?:(?==)(?<!{_CREDENTIAL_NAME})={{1,2}}+(?! ?["']?[^\s"',;)]))?"""
)
# Match the full value assigned to a credential name: up to its closing quote, or else whitespace or the next field.
_WHOLE_VALUE = (
    r"""(?:"(?:\\.|[^"\\\n])++(?=")|'(?:\\.|[^'\\\n])++(?=')"""
    r"""|["']?(?:(?![&;,][\w-]++=|[;,](?![^\s"']))[^\s"'])++)"""
)
# A candidate is a private key, the password in a URL, an assigned value, or a long token that is not a plain word.
# Values assigned to non-credential names end at the first separator, so an embedded credential matches separately.
_CANDIDATE = "|".join(
    [
        _PRIVATE_KEY,
        _URL_PREFIX + r"""[^\s/"']+(?=@)""",
        rf"""(?<=\w)(?={_NAME_END}[:=])(?<={_CREDENTIAL_NAME}){_NAME_END}{_ASSIGNMENT_PREFIX}"""
        + _NOT_URL_OR_PRIVATE_KEY
        + _WHOLE_VALUE,
        _ASSIGNMENT_PREFIX
        + _NOT_URL_OR_PRIVATE_KEY
        + r"""(?:["'][^\s"':=]++|[^\s"'`,;:&<>=]++)"""
        + _BASE64_PADDING,
        r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]*+(?![\w+/-]))[\w+/-]++(?:\.[\w-]{16,}+){0,2}"
        + _BASE64_PADDING,
    ]
)
_VALUE_PREFIX = f"""^(?:{_URL_PREFIX}|{_NAME_END}{_ASSIGNMENT_PREFIX}["']?)?"""
_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SecretModel:
    """A random forest compiled to SQL over the ``features`` array, giving the fraction of trees that vote "secret"."""

    votes_sql: str
    dictionary: tuple[str, ...]


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 15,
    max_depth: int = 9,
    seed: int = 0,
) -> SecretModel:
    """Train the forest on findings with ``value``, ``before``, ``after``, ``path`` and the boolean ``is_secret``.

    Use :func:`find_candidates` to list findings for manual labeling. Rows without a label or a value are dropped, and
    if none remain the model classifies every candidate as a secret.
    """
    labeled = findings.filter(F.col("is_secret").isNotNull() & (F.length("value") > 0))
    context_cols = (F.coalesce(name, F.lit("")) for name in ("before", "after", "path"))
    features = _build_features(F.col("value"), *context_cols, dictionary).alias(
        "features"
    )
    training_df = materialize(
        labeled.select(features, F.col("is_secret").cast("double").alias("label"))
    )
    if training_df.isEmpty():
        return SecretModel("1D", tuple(dictionary))
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    forest = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    )
    return SecretModel(f"({' + '.join(tree_exprs)}) / {trees}", tuple(dictionary))


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``start``, ``end``, ``value``, ``before``, ``after`` and ``path``."""
    return _with_candidates(docs, path).select(
        "payload.doc_id", F.inline("candidates"), "path"
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` (code point offsets ``start:end`` and ``score``) and ``masked_text``.

    ``path`` names a column of file paths, used to ignore weak passwords in tests and examples; None and null are
    treated as an empty path. Null text stays null and, like empty text, has no candidates. Each row is scanned in full
    and independently. Existing columns with the output names are replaced.
    """
    return unpack_payload(
        _scan(docs, model, path, threshold, mask),
        "n_candidates",
        "secrets",
        "masked_text",
    )


def mask_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Return ``docs`` with ``text`` masked as in :func:`scan_secrets` and ``n_chars``, if present, recomputed."""
    masked = F.col(PAYLOAD).withField("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        masked = masked.withField(
            "n_chars", F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        )
    scanned = _scan(docs, model, path, threshold, mask)
    return unpack_payload(
        scanned.withColumn(
            PAYLOAD, F.when(F.size("secrets") > 0, masked).otherwise(F.col(PAYLOAD))
        )
    )


def _scan(
    docs: DataFrame, model: SecretModel, path: str | None, threshold: float, mask: str
) -> DataFrame:
    def extract_features(candidate: Column) -> Column:
        return _build_features(
            candidate["value"],
            candidate["before"],
            candidate["after"],
            F.col("path"),
            model.dictionary,
        )

    def mask_part(part: Column) -> Column:
        replacement = F.concat(
            F.regexp_extract(part["matches"], _VALUE_PREFIX, 0), F.lit(mask)
        )
        return F.concat_ws(
            "",
            part["gaps"],
            F.when(part["scores"] >= threshold, replacement).otherwise(part["matches"]),
        )

    def build_finding(candidate: Column, score: Column) -> Column:
        return F.struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            score.alias("score"),
        )

    scored = _with_candidates(docs, path).withColumn(
        "vectors", F.transform("candidates", extract_features)
    )
    scored = scored.withColumn(
        "scores",
        _evaluate_once(F.expr(f"transform(vectors, features -> {model.votes_sql})")),
    )
    masked_text = F.array_join(
        F.transform(F.arrays_zip("gaps", "matches", "scores"), mask_part), ""
    )
    output_cols = {
        "n_candidates": F.size("candidates"),
        "secrets": F.filter(
            F.zip_with("candidates", "scores", build_finding),
            lambda x: x["score"] >= threshold,
        ),
        "masked_text": F.when(
            F.array_max("scores") >= threshold, masked_text
        ).otherwise(F.col("text")),
    }
    return scored.withColumns(output_cols)


def _with_candidates(docs: DataFrame, path: str | None) -> DataFrame:
    """Split each text into regex ``matches`` and the ``gaps`` around them, and build a candidate struct per match."""
    file_path = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    matches = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_CANDIDATE), 0)
    gaps = F.when(F.size("matches") > 0, F.split("text", _CANDIDATE)).otherwise(
        F.array(F.lit(""))
    )
    matched = docs.select(
        pack_payload(),
        "text",
        file_path.alias("path"),
        _evaluate_once(matches).alias("matches"),
    )

    def build_candidate(part: Column) -> Column:
        prefix = F.regexp_extract(part["match"], _VALUE_PREFIX, 0)
        value = F.substr(part["match"], F.length(prefix) + 1)
        before = F.concat(
            part["last_match"], part["gap"], F.regexp_replace(prefix, r"[ \t]+", " ")
        )
        return F.struct(
            (part["end"] - F.length(value)).alias("start"),
            part["end"].alias("end"),
            value.alias("value"),
            F.right(before, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(part["next_gap"], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    def align_to_matches(values: Column | str, start: int = 1) -> Column:
        return F.slice(values, start, F.size("matches"))

    lengths = F.zip_with(
        align_to_matches("gaps"),
        "matches",
        lambda gap, match: F.length(gap).cast("long") + F.length(match),
    )
    parts = F.arrays_zip(
        align_to_matches(F.array_prepend("matches", "")).alias("last_match"),
        align_to_matches("gaps").alias("gap"),
        F.col("matches").alias("match"),
        align_to_matches("gaps", 2).alias("next_gap"),
        _prefix_sums(lengths).alias("end"),
    )
    return matched.withColumn("gaps", _evaluate_once(gaps)).withColumn(
        "candidates", _evaluate_once(F.transform(parts, build_candidate))
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that predicate pushdown cannot make Spark evaluate it again."""
    return F.explode(F.array(value))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one sum at a time would take quadratic time."""

    def add_shifted_sums(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, index: x + F.coalesce(F.get(acc, index - offset), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
        values,
        add_shifted_sums,
    )


def _build_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.length(value)
    lowercased = F.lower(value)

    def char_fraction(characters: str) -> Column:
        return 1 - F.length(F.translate(value, characters, "")) / length

    dictionary_pattern = "|".join(
        f"\\Q{word.lower()}\\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    preceding_word = F.regexp_extract(before, r"([\w-]+)\W*$", 1)
    features = [
        length,
        # Character transition rates: character class changes, vowel runs and repeated characters.
        (F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1)
        / length,
        F.regexp_count(lowercased, F.lit("[aeiou]+")) / length,
        F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        char_fraction(digits),
        char_fraction(ascii_uppercase),
        char_fraction(ascii_lowercase + ascii_uppercase + digits),
        char_fraction(digits + "abcdefABCDEF"),
        char_fraction(" "),
        value.rlike(_PROVIDER_PREFIXES),
        1 - F.length(F.regexp_replace(lowercased, dictionary_pattern, "")) / length,
        path.rlike(_TEST_PATHS),
        path.rlike(_SETTINGS_PATHS),
        preceding_word.rlike(_CREDENTIAL_WORDS) | before.rlike(f"{_URL_PREFIX}$"),
        preceding_word.rlike(_PASSWORD_WORDS) & before.rlike("""["']$"""),
        preceding_word.rlike(_CHECKSUM_WORDS),
        before.rlike(_CREDENTIAL_WORDS),
        before.rlike(f"""{_ASSIGNMENT_PREFIX}["']?$"""),
        F.concat_ws(" ", before, after).rlike(_EXAMPLE_WORDS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert an MLlib tree's debug string ("If (feature 3 <= 0.5)", "Else (...)", "Predict: 1.0") to nested IFs."""
    node_type, *tokens = next(lines).replace("(", "").replace(")", "").split()
    if node_type == "Predict:":
        return f"{tokens[0]}D"
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(features[{tokens[1]}] <= {tokens[3]}D, {left_sql}, {right_sql})"
