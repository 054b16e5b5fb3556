"""Tests for each stage of the corpus pipeline. The password in the test data is fake."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adweave.llm.corpus import DOCUMENT_COLUMNS, store
from adweave.llm.token_ids import read_tokenizer
from tests.llm.build import documents, generate_text, with_conflicting_columns

CLEAN_DOCS = {n: generate_text(n, 150) for n in range(60)} | {
    None: generate_text(60, 150),
    60: generate_text(61, 4_000),
}
REJECTED_DOCS = {70: None, 71: "", 72: "12 34", 73: "λόγος και " * 20}
DUPLICATE_DOCS = {80: CLEAN_DOCS[1], 81: CLEAN_DOCS[60].upper() + " tane"}
DOCS_WITH_SECRETS = {90: generate_text(90, 150) + " password = hunter2222"}


@pytest.fixture(scope="module")
def stages(spark):
    """Return the output rows of each stage by name. The first input row is duplicated."""
    ids, texts = zip(
        (0, CLEAN_DOCS[0]),
        *(CLEAN_DOCS | REJECTED_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS).items(),
    )
    langs = [None if doc_id in (2, 73) else "aa" for doc_id in ids]
    source_by_id = dict.fromkeys(range(10, 60), "hot") | {60: "long", 90: "leak"}
    sources = [source_by_id.get(doc_id) for doc_id in ids]
    docs_df = documents(spark, texts, ids, langs, sources)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, with_conflicting_columns(docs_df), ""))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def get_doc_ids(rows):
    return {row.doc_id for row in rows}


def test_intermediate_stages_return_document_columns(stages):
    assert {tuple(rows[0].asDict()) for rows in list(stages.values())[:-1]} == {
        DOCUMENT_COLUMNS
    }


def test_language_id_drops_documents_with_unknown_language(stages):
    assert get_doc_ids(stages["language_id"]) == {
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *DOCS_WITH_SECRETS,
    }
    assert {row.lang for row in stages["language_id"]} == {"aa"}


def test_dedup_keeps_one_document_per_group(stages):
    deduped = stages["simhash_near_dedup"]
    assert (
        get_doc_ids(deduped) == {*CLEAN_DOCS, *DOCS_WITH_SECRETS}
        and len(deduped) == len(CLEAN_DOCS) + 1
    )


def test_dedup_keeps_or_drops_rows_with_same_id_together(spark):
    expected = [
        (1, CLEAN_DOCS[1]),
        (2, CLEAN_DOCS[2]),
        (2, CLEAN_DOCS[1]),
        (None, CLEAN_DOCS[3]),
    ]
    duplicates = [(3, CLEAN_DOCS[1]), (3, CLEAN_DOCS[2])]
    ids, texts = zip(*expected, *expected[2:], *duplicates)
    deduped = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, texts, ids), ""
    ).collect()
    assert {(row.doc_id, row.text) for row in deduped} == set(expected) and len(
        deduped
    ) == len(expected)


def test_secret_scan_masks_only_secrets(stages):
    masked = {90: DOCS_WITH_SECRETS[90].replace("hunter2222", "[SECRET]")}
    assert {
        row.doc_id: row.text for row in stages["secret_scan"]
    } == CLEAN_DOCS | masked
    assert all(row.n_chars == len(row.text) for row in stages["secret_scan"])


def test_source_mix_downsamples_only_dominant_source(stages):
    chars_before = sum(row.n_chars for row in stages["secret_scan"])
    chars_after = sum(row.n_chars for row in stages["source_mix"])
    assert get_doc_ids(stages["secret_scan"]) - get_doc_ids(stages["source_mix"]) < set(
        range(10, 60)
    )
    assert chars_after / chars_before == pytest.approx(0.9, abs=0.02)


def test_packed_chunks_decode_to_source_mix_texts(stages):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    assert get_doc_ids(stages["packing"]) == get_doc_ids(stages["source_mix"])
    for doc_id, text, *_ in stages["source_mix"]:
        chunks = sorted(
            (row.start, row.ids) for row in stages["packing"] if row.doc_id == doc_id
        )
        ids = np.frombuffer(b"".join(ids for _, ids in chunks), "<u4")
        assert tokenizer.decode(ids[:-1].tolist()) == text


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
