"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import re

import pytest

from gridgap.llm import queries
from gridgap.llm.secret_examples import generate_synthetic_findings
from gridgap.llm.secret_scan import find_secrets, fit_secret_forest, redact_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_rows, sort_null_safe
from tests.support import get_executed_plan, create_df, to_sorted_rows

HEX_TOKEN = "7c1f09be44a3d85e6b20f9a1c37d5e8402b6af93"
PEM_KEY_TEMPLATE = (
    "-----BEGIN {0}-----\n{1}MIIBq8ZkT3vN0wLx\n2mHc5JdF9sGa+Q==\n-----END {0}-----"
)
SECRETS = [
    ('é token = "{}" and so on', HEX_TOKEN),
    ("curl -H 'Authorization: Bearer {}'", "q8ZkT3vN0wLx7RbY2mHc5JdF9sGa"),
    ("the key {} was pasted here", "AKIA" + "Q7X2M9ZK4TB6W1RD"),
    ("DB_PASSWORD={}\nDEBUG=false", "vK7q#zR2mx9T"),
    ("mysql://root:{}@db.example/shop", "pW4k9ZtQ2x"),
    ("filler " * 50_000 + "api_key: '{}'", HEX_TOKEN.upper()),
    ("{}\n", PEM_KEY_TEMPLATE.format("RSA PRIVATE KEY", "")),
    (
        "{}\n",
        PEM_KEY_TEMPLATE.format(
            "EC PRIVATE KEY",
            "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,7C1F09BE\n\n",
        ),
    ),
    (
        "{}\n",
        PEM_KEY_TEMPLATE.format(
            "PGP PRIVATE KEY BLOCK", "Version: Mailer v2.1 (Linux)\n\n"
        ),
    ),
    (
        '"private_key": "{}\\n",',
        PEM_KEY_TEMPLATE.format("PRIVATE KEY", "").replace("\n", "\\n"),
    ),
    ("db:\n  password: {}\n  port: 5432", "tR4m#kW8xq2Z"),
    ("[mail]\nPassword = {}\n", "hQ9zk3VbN7"),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN}",
    'api_key = "YOUR_API_KEY_HERE"',
    'password = "xxxxxxxxxxxx"',
    "see DefaultConnectionManagerFactory in src/main/java/org/example",
    "Kraftfahrzeughaftpflichtversicherung costs 1234567812345678",
    'token = "[SECRET]"',
    "password: required",
    "token = session.get_token(request)",
    "secret: ${DATABASE_SECRET}",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_locates_secrets_and_filters_false_positives(spark, forest):
    texts = [template.format(secret) for template, secret in SECRETS] + NON_SECRETS
    findings_df = find_secrets(documents(spark, list(enumerate(texts))), forest)
    findings = to_sorted_rows(findings_df, "doc_id", "start", "candidate", "is_secret")
    assert {doc_id for doc_id, *_ in findings} == set(range(len(texts)))
    assert all(
        texts[doc_id].startswith(candidate, start)
        for doc_id, start, candidate, _ in findings
    )
    expected = [(doc_id, secret) for doc_id, (_, secret) in enumerate(SECRETS)]
    assert [
        (doc_id, candidate) for doc_id, _, candidate, is_secret in findings if is_secret
    ] == expected


def test_redaction_masks_only_secrets_without_python_udfs_or_shuffle(spark, forest):
    clean_rows = [*EDGE_CASE_ROWS, *enumerate(NON_SECRETS)]
    secret_rows = [
        (None, " ".join(template.format(secret) for template, secret in SECRETS))
    ]
    docs_df = documents(spark, clean_rows + secret_rows)
    redacted_df = redact_secrets(docs_df, forest, mask="#")
    expected = clean_rows + [
        (None, " ".join(template.format("#") for template, _ in SECRETS))
    ]
    assert redacted_df.columns == docs_df.columns
    assert sort_null_safe(
        to_sorted_rows(redacted_df, "doc_id", "text")
    ) == sort_null_safe(expected)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(redacted_df))


def test_classifies_holdout_findings_accurately(spark, forest):
    holdout_df = generate_synthetic_findings(spark, per_case=240).exceptAll(
        generate_synthetic_findings(spark)
    )
    docs_df = holdout_df.selectExpr(
        "int(is_secret) AS doc_id", "path", "before || candidate || after AS text"
    )
    predictions_df = find_secrets(docs_df, forest, "path").selectExpr(
        "doc_id", "int(is_secret) AS found"
    )
    positive_rates = to_sorted_rows(predictions_df.groupBy("doc_id").avg("found"))
    assert positive_rates[0][1] < 0.05 and positive_rates[1][1] > 0.95


def test_forest_learns_path_features_from_labelled_findings(spark, forest):
    rows = [
        (n, f'token = "{HEX_TOKEN}{n}"', "tests/data.py" if n % 2 else None)
        for n in range(40)
    ]
    docs_df = create_df(spark, "doc_id bigint, text string, file string", rows)
    labelled_df = find_secrets(docs_df, forest, "file").selectExpr(
        "* EXCEPT (is_secret)", "path IS NULL AS is_secret"
    )
    predictions_df = find_secrets(
        docs_df, fit_secret_forest(labelled_df, trees=51), "file"
    )
    scores = dict(to_sorted_rows(predictions_df, "doc_id", "score"))
    assert scores[0] - scores[1] > 0.25


def test_empty_input_yields_no_findings_and_a_forest_that_flags_all_candidates(
    spark, forest
):
    empty_df = find_secrets(documents(spark, []), forest)
    assert empty_df.collect() == []
    unfiltered_df = find_secrets(
        documents(spark, [(1, NON_SECRETS[0])] * 2), fit_secret_forest(empty_df)
    )
    assert to_sorted_rows(unfiltered_df, "start", "is_secret") == [(16, True)] * 2


def test_secret_findings_query_flags_exactly_the_embedded_tokens(spark, sample_dir):
    expected = [
        (doc_id, match.start(1), 40)
        for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
        for match in re.finditer(r'(?i)token = "(\w{40})"', text)
    ]
    secrets_df = queries.secret_findings(spark, sample_dir).where("is_secret")
    assert (
        expected and to_sorted_rows(secrets_df, "doc_id", "start", "length") == expected
    )


def test_redacts_secret_when_variable_name_is_also_a_candidate(spark, forest):
    cases = [
        ('GITHUB_ACCESS_TOKEN = "{}"', HEX_TOKEN),
        ("DATABASE_PASSWORD={}", HEX_TOKEN[:32]),
        ("payment_service_api_key: {}", "3f2b8c1e-9d47-4a65-b0e3-7c5a1d9f4e28"),
        ("AWS_ACCESS_KEY_ID={}", "AKIA" + "Q7X2M9ZK4TB6W1RD"),
    ]
    non_secrets = [
        f'LATEST_RELEASE_COMMIT = "{HEX_TOKEN}"',
        f"DOWNLOAD_FILE_CHECKSUM={HEX_TOKEN}",
    ]
    docs_df = documents(
        spark,
        list(
            enumerate(
                [template.format(secret) for template, secret in cases] + non_secrets
            )
        ),
    )
    expected = [template.format("#") for template, _ in cases] + non_secrets
    assert to_sorted_rows(
        redact_secrets(docs_df, forest, mask="#"), "doc_id", "text"
    ) == list(enumerate(expected))


def test_context_window_includes_adjacent_candidates(spark, forest):
    text = (
        f"DATABASE_PASSWORD={HEX_TOKEN} é\U0001f30d "
        + "".join(f":pw{n:04}@" for n in range(20))
        + f" {HEX_TOKEN}"
    )
    rows = to_sorted_rows(
        find_secrets(documents(spark, [(1, text)]), forest),
        "start",
        "candidate",
        "before",
        "after",
    )
    assert len(rows) == 23
    for start, candidate, before, after in rows:
        assert (before, after) == (
            text[:start][-48:],
            text[start + len(candidate) :][:48],
        )
