"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import random
import string

import pyarrow as pa
import pytest

from adweave.llm.corpus import read_table
from adweave.llm.secrets import (
    bootstrap_samples,
    find_secrets,
    fit_secret_model,
    mask_secrets,
    secret_scan_query,
)
from tests.llm.build import EDGE_CASE_TEXTS, collect_sorted_rows, documents

HEX_STRING = "0123456789abcdef" * 2
FAKE_API_KEY = "q7Zp2XvK9mWb4RjT8yHc3NfL"

RULE_CASES = {
    "é\U0001f600 PassWord = 'hunter22'": [("assign", 3, 23)],
    '{"api_key":"1234567"} apikey=12345678': [("assign", 22, 37)],
    "token: token: abcdefgh": [],
    "to\u212aen=abcdefgh secret\t=abcdefgh": [],
    "AKIA" + "A" * 11 + " AKIA" + "A" * 12: [("access", 16, 32)],
    f"{HEX_STRING[1:].replace('a', '0').replace('bcdef', '11111')} secret={HEX_STRING}": [
        ("assign", 32, 71),
        ("hex", 39, 71),
    ],
}

IDENTIFIERS = """getElementsByClassName AbstractSingletonProxyFactoryBean max_concurrent_requests
    DEFAULT_CONNECTION_TIMEOUT internationalization src/main/resources/templates
    content-security-policy Donaudampfschifffahrtsgesellschaft convertUtf8ToUtf16String
    customer_orders_2024_backup XMLHttpRequestUpload 4111111111111111 ------------------""".split()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_secret_model(
        bootstrap_samples(read_table(spark, sample_dir, "documents"))
    )


def test_rule_spans_use_code_point_offsets(model):
    assert model.spans(pa.array(RULE_CASES)) == list(RULE_CASES.values())


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
    ids=["base64", "base36", "hex"],
)
def test_detects_random_strings_not_matched_by_rules(model, alphabet):
    rng = random.Random(0)
    texts = [f"use {''.join(rng.choices(alphabet, k=28))} here" for _ in range(300)]
    assert model.spans(pa.array(texts)).count([("random", 4, 32)]) >= 290


def test_does_not_flag_ordinary_identifiers(model):
    results = model.spans(pa.array(IDENTIFIERS))
    assert [name for name, spans in zip(IDENTIFIERS, results) if spans] == []


def test_model_learns_from_training_labels(spark):
    samples = [
        ("ab" * 500, True),
        ("abb" * 300, False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    df = spark.createDataFrame(samples, "value string, is_secret boolean")
    secret_score, benign_score = fit_secret_model(df).evidence(
        pa.array(["ab" * 9, "abb" * 6])
    )
    assert secret_score > 0 > benign_score


def test_masking_merges_overlapping_spans_and_skips_edge_case_texts(spark, model):
    secret_texts = [
        f"書 token={HEX_STRING} and {FAKE_API_KEY}.",
        "word " * 300_000 + FAKE_API_KEY,
    ]
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *secret_texts],
        ids=[0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9, None],
    )

    results = collect_sorted_rows(
        find_secrets(docs_df, model, keep=["doc_id", "spans"])
    )
    masked = [
        row.masked
        for row in collect_sorted_rows(mask_secrets(docs_df, model, mask="#"))
    ]

    assert [len(row.spans) for row in results] == [0] * len(EDGE_CASE_TEXTS) + [3, 1]
    assert masked == [None] * len(EDGE_CASE_TEXTS) + [
        "書 token=# and #.",
        "word " * 300_000 + "#",
    ]


def test_untrained_model_applies_only_rules(spark):
    untrained = fit_secret_model(bootstrap_samples(documents(spark, [])))
    assert untrained.spans(pa.array([FAKE_API_KEY, HEX_STRING])) == [
        [],
        [("hex", 0, 32)],
    ]
    assert find_secrets(documents(spark, []), untrained).isEmpty()


def test_report_digest_includes_only_rule_based_spans(spark, sample_dir, tmp_path):
    docs_df = read_table(spark, sample_dir, "documents")
    secret_df = documents(
        spark, [f"token={HEX_STRING} {FAKE_API_KEY}"], ids=[-1]
    ).select(*docs_df.columns)
    docs_df.union(secret_df).write.parquet(f"{tmp_path}/documents.parquet")

    secret_row, *sample_rows = collect_sorted_rows(
        secret_scan_query(spark, str(tmp_path))
    )

    rule_spans = "assign:0:38,hex:6:38"
    digest = hashlib.sha256(rule_spans.encode()).hexdigest()
    assert secret_row == (-1, 1, 0, 1, digest, f"{rule_spans},random:39:63", 1)
    assert (
        sum(row.n_assign for row in sample_rows)
        > 0
        == sum(row.n_random for row in sample_rows)
    )
