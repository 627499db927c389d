"""Test secret detection and masking. All credentials in this file are fake."""

import base64
import hashlib
import random
import re

import pytest
import regex
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shelfstats.llm import queries, secret_scan
from shelfstats.llm.secret_examples import generate_synthetic_findings
from shelfstats.llm.secret_scan import (
    MASK,
    find_candidates,
    mask_secrets,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpus import make_documents_df, edge_case_rows, with_conflicting_columns
from tests.rows import values

HEX = hashlib.sha1(b"made up").hexdigest()
BASE64 = base64.b64encode(hashlib.sha256(b"made up").digest()).decode()
KEY_LINES = "\n".join([BASE64[:40]] * 3 + [BASE64[-8:]])
KEY_HEADERS = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX[:32].upper()}\n"
SECRETS = [
    ('é😀 token = "{}" and more', HEX),
    ("AWS_SECRET_ACCESS_KEY={}\nREGION=eu", BASE64[:40]),
    ('{{"apiKey": "{}"}}', BASE64),
    ("Authorization: Bearer {}", BASE64[3:35]),
    ("postgres://admin:{}@db.invalid/main", "Tr0ub4dor93"),
    ("password: {}", "Winterfell2031!"),
    ("it was {} all along", "ghp_" + re.sub(r"\W", "", BASE64)[:36]),
    (
        "{}\n",
        f"-----BEGIN RSA PRIVATE KEY-----\n{BASE64}\n{BASE64}\n-----END RSA PRIVATE KEY-----",
    ),
    (
        "a\n{}\nb",
        f"-----BEGIN RSA PRIVATE KEY-----\n{KEY_HEADERS}\n{KEY_LINES}\n-----END RSA PRIVATE KEY-----",
    ),
    (
        "{}",
        f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n{KEY_LINES}\n=aB3d\n-----END PGP PRIVATE KEY BLOCK-----",
    ),
    (
        "{}\nThe paste ended there.",
        f"-----BEGIN RSA PRIVATE KEY-----\n{KEY_HEADERS}\n{KEY_LINES}",
    ),
    ("{}", f"-----BEGIN OPENSSH PRIVATE KEY-----\n{KEY_LINES}"),
    (
        "private_key: {}\nport",
        f"-----BEGIN EC PRIVATE KEY-----\n{KEY_LINES}\n-----END EC PRIVATE KEY-----",
    ),
    (
        'pem = "{}"',
        f"-----BEGIN PRIVATE KEY-----\n{KEY_LINES}\n-----END PRIVATE KEY-----",
    ),
    ('password = "{}" # rotate', "Corr3ct9 Horse7 Battery2"),
    ("'pwd' => '{}',", "lurid quokka banjo"),
    ("DB_PASSWORD={}\n", "Xk9f2Lq7&Zp41mWv8"),
    ('password = "{}"', "ab3:Zp41mWv8"),
    ('password = "{}"', r"ab3\"Zp41mWv8"),
    ('password = "{}"', "x7Qp2"),
    ("password:" + " " * 10 + "{}", "Tr0ub4dor93"),
    ("PRODUCTION_DB_PASSWORD" + " " * 50 + "=" + "\t" * 50 + "{};", "Tr0ub4dor93"),
    ("PRODUCTION_DB_PASSWORD=  {}", "Tr0ub4dor93"),
    ("https://db.invalid/?user=me&password={}&ssl=true", "Tr0ub4dor93"),
    ("config: password={}", "Tr0ub4dor93"),
    ('auth_url = "redis://:{}@cache.invalid"', "Tr0ub@4dor93"),
    ('{{"Authorization": "{}"}}', f"Bearer {BASE64[3:35]}"),
    ('auth_note = "{}"', f"please use ghp_{HEX[:36]} for the server and the client"),
    ('note = "use {} for now"', "ghp_" + HEX[:36]),
]
FALSE_POSITIVES = [
    f"fixed in commit {HEX}",
    f"sha256: {HEX}",
    'api_key = "your_api_key_here"',
    'password = "Enter your password here"',
    '{"token":null,"auth":true}',
    "The key: nothing is certain.",
    "token = get_session_token_from_request()",
    "see src/main/java/service/handler for details",
    "order 9807915762804490 was shipped",
    "request 123e4567-e89b-12d3-a456-426614174000 failed",
    "Note: something happened, UNCHARACTERISTICALLY!!",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_filter(generate_synthetic_findings(spark))


def test_locates_and_masks_secrets_and_ignores_false_positives(spark, model):
    texts = [template.format(value) for template, value in SECRETS] + FALSE_POSITIVES
    rows = sorted(
        scan_secrets(
            make_documents_df(spark, enumerate(texts)), model, path=None
        ).collect()
    )
    assert all(row.n_candidates for row in rows)
    assert [row.masked_text for row in rows] == [
        template.format(MASK) for template, _ in SECRETS
    ] + FALSE_POSITIVES
    assert [row.text[start:end] for row in rows for start, end, _ in row.secrets] == [
        value for _, value in SECRETS
    ]


def _candidate_spans(text: str) -> list[tuple[int, int]]:
    matches = regex.finditer(secret_scan._CANDIDATE, text, regex.ASCII)
    return [
        (
            match.start()
            + re.match(secret_scan._VALUE_PREFIX, match[0], re.ASCII).end(),
            match.end(),
        )
        for match in matches
    ]


def test_spans_and_masks_match_reference_implementation(spark, model):
    rng = random.Random(0)
    lines = [*(template.format(value) for template, value in SECRETS), *FALSE_POSITIVES]
    separators = ["\n", " ", " é😀 ", "\r\n\t", ""]
    texts = [
        "".join(line + rng.choice(separators) for line in rng.choices(lines, k=i % 9))
        for i in range(150)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in _candidate_spans(text)
    ]
    assert values(find_candidates(docs), "doc_id start end") == expected
    for row in scan_secrets(docs, model).collect():
        masked_text = row.text
        candidates = _candidate_spans(row.text)
        for start, end, _ in reversed(row.secrets):
            assert (start, end) in candidates
            masked_text = masked_text[:start] + MASK + masked_text[end:]
        assert (row.n_candidates, row.masked_text) == (len(candidates), masked_text)


def test_weak_password_masking_depends_on_file_path(spark, model):
    rows = [
        (1, "password = 'Hunter42'", "config/prod.yml"),
        (2, "password = 'Hunter42'", "tests/login.py"),
    ]
    docs = make_documents_df(spark, rows, "file").withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    masked_df = mask_secrets(docs, model, "file")
    assert values(masked_df, "text n_chars", "doc_id") == [
        (f"password = '{MASK}'", 21),
        (rows[1][1], -1),
    ]


def test_query_masks_password_regardless_of_source_name(spark, tmp_path):
    rows = [
        (doc_id, "password: Tr0ub4dor93", source)
        for doc_id, source in enumerate(["web", "web-sample", "docs"])
    ]
    make_documents_df(spark, rows, "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(queries.secret_findings(spark, str(tmp_path)), "masked_text") == 3 * [
        f"password: {MASK}"
    ]


def test_held_out_accuracy(spark, model):
    """A secret counts as correct only if it is detected and fully masked."""
    held_out_df = generate_synthetic_findings(spark, 9_000).exceptAll(
        generate_synthetic_findings(spark)
    )
    closing_quote = F.regexp_extract("before", """["']?$""", 0)
    scanned_df = scan_secrets(
        held_out_df.withColumn(
            "text", F.concat("before", "value", closing_quote, "after")
        ),
        model,
        "path",
    )
    correct_by_label = {True: [], False: []}
    for row in scanned_df.collect():
        covering_spans = [
            span
            for span in row.secrets
            if span.start <= len(row.before) <= span.end - len(row.value)
        ]
        correct_by_label[row.is_secret].append(
            bool(covering_spans) if row.is_secret else not row.secrets
        )
    assert all(
        sum(correct) >= 0.93 * len(correct) for correct in correct_by_label.values()
    )


def test_compiled_forest_matches_individual_tree_votes(spark, monkeypatch):
    captured = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, training_df):
        captured.extend([training_df, original_fit(estimator, training_df)])
        return captured[-1]

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    compiled_model = train_secret_filter(
        generate_synthetic_findings(spark, 300), trees=5
    )
    training_df, forest = captured
    features_df = training_df.select(
        F.col("features").alias("vector"), vector_to_array("features").alias("features")
    )
    votes = features_df.select("vector", F.expr(compiled_model.votes_sql)).collect()
    trees = forest.trees
    assert all(
        vote_share == sum(tree.predict(vector) for tree in trees) / 5
        for vector, vote_share in votes
    )
    assert len({vote_share for _, vote_share in votes}) > 2


def test_filter_can_be_trained_on_custom_findings(spark):
    texts = [
        f"{word} {hashlib.md5(bytes([n])).hexdigest()}"
        for n in range(40)
        for word in ("commit", "token")
    ]
    docs = make_documents_df(spark, enumerate(texts), "source")
    inverted_labels_df = find_candidates(docs).withColumn(
        "is_secret", F.col("before") == "commit "
    )
    masked_texts = values(
        mask_secrets(docs, train_secret_filter(inverted_labels_df, trees=5)),
        "text",
        "doc_id",
    )
    assert masked_texts == [
        f"commit {MASK}" if text.startswith("commit") else text for text in texts
    ]


def test_text_with_thousands_of_secrets_is_fully_scanned(spark, model):
    text = "".join(f'{"é" * (number % 7)} token = "{HEX}"\n' for number in range(3_000))
    row = scan_secrets(make_documents_df(spark, [(1, text)], "source"), model).first()
    assert [text[start:end] for start, end, _ in row.secrets] == [HEX] * 3_000
    assert row.masked_text == text.replace(HEX, MASK)


def test_very_long_keys_values_and_whitespace_produce_single_match(spark, model):
    key = "-----BEGIN PRIVATE KEY-----" + f"\n{BASE64[:40]}" * 5_000
    texts = [
        key,
        f"{key}\n-----END PRIVATE KEY-----",
        f'token{" " * 100_000}= "{BASE64[:40] * 5_000}"',
    ]
    masked_texts = values(
        mask_secrets(make_documents_df(spark, enumerate(texts)), model),
        "text",
        "doc_id",
    )
    assert masked_texts == [MASK, MASK, f'token{" " * 100_000}= "{MASK}"']


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows(), "source")
    )
    assert mask_secrets(docs, model).collect() == docs.collect()
    assert values(scan_secrets(docs, model), "n_candidates secrets") == [(0, [])] * len(
        edge_case_rows()
    )
    assert scan_secrets(docs.limit(0), model).count() == 0
    untrained_model = train_secret_filter(generate_synthetic_findings(spark, 0))
    assert values(
        mask_secrets(
            make_documents_df(spark, [(1, f"commit {HEX}")]), untrained_model, None
        ),
        "text",
    ) == [f"commit {MASK}"]


def test_scan_plan_has_no_udf_or_shuffle_and_searches_each_text_once(
    spark, model, data_dir, capsys
):
    mask_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), model).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange|UDF", plan)
    assert plan.count("regexp_extract_all(coalesce(text") == 1
