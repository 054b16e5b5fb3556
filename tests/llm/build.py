"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one  TWO",
    "12 34 ?!",
    "ÉTÉ été\u00a0İ ſ\x1c\x00 書 \U0001f600 end",
    "the same words " * 3,
    "the same words " * 3,
    "x" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block bucket component_id count digest fingerprint fit hash ids kept key kind lane
    lang_pred n_tokens perplexity position score shard size sketch spans start vertex""".split()

_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def generate_text(seed, n_words=80, syllables="ta ne ri so ku mal ven dor is el"):
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    parts = syllables.split()

    def generate_word():
        return "".join(
            rng.choices(parts, range(len(parts), 0, -1), k=rng.randint(1, 3))
        )

    return " ".join(
        generate_word() + rng.choices(["", ",", "."], [12, 1, 1])[0]
        for _ in range(n_words)
    )


def tokenize_words(text):
    return re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def documents(spark, texts, ids=None, langs=None, sources=None, partitions=2):
    """Build a documents DataFrame (default IDs from 0) with extra columns to catch collisions."""
    columns = [
        list(ids or range(len(texts))),
        list(texts),
        langs or ["xx"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    df = spark.createDataFrame(pa.table(columns, schema=_SCHEMA)).repartition(
        partitions
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_rows(df):
    """Collect the rows of ``df`` sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def run_corpus_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the documents table in ``data_dir`` and return the rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(sql).fetchall()
