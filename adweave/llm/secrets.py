"""Detect secrets with three regex rules, plus character-level Markov models for unknown formats.

One model is trained on random strings and the other on ordinary identifiers. A long run of key
characters is flagged as a secret if it is much more likely under the first model.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    explode,
    get,
    initcap,
    inline,
    left,
    lit,
    lower,
    regexp_extract_all,
    replace,
    right,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
)

from adweave.llm.arrays import to_byte_buffers, offsets_to_run_ids
from adweave.llm.corpus import bounded_sample, read_table, sanitize_text
from adweave.llm.texts import map_texts, text_blocks

# Rule name -> (pattern, minimum secret length). The last capture group is the secret. Matches of
# the same rule don't overlap, and a match that is too short still consumes its text.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Span kind for secrets detected by the Markov models.
RANDOM = "random"

_KINDS = [*RULES, RANDOM]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_MIN_DISTINCT_CHARACTERS = 6

# Symbol 0 represents both the start of a string and any character outside the key alphabet.
_NUM_SYMBOLS = len(_KEY_CHARACTERS) + 1
_BYTE_TO_SYMBOL = np.array([_KEY_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)])

# Minimum interpolation weight of the lower-order model, regardless of context frequency. Real
# identifiers contain n-grams unseen in training, which alone must not make them look random.
_MIN_BACKOFF = 0.4


@dataclass(frozen=True)
class SecretModel:
    """Classifier that distinguishes random strings from identifiers.

    Attributes:
        log_ratios: Base-2 log-likelihood ratio (secret vs. identifier) of each character given
            the previous two.
        min_length: Minimum length of a run of key characters to be scored.
        min_bits: Minimum total log-likelihood ratio for a secret.
        min_bits_per_character: Minimum average log-likelihood ratio per character for a secret.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_bits: float = 12.0
    min_bits_per_character: float = 0.5

    def evidence(self, values: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio of each string, in bits."""
        transitions, row_indices = _encode_transitions(values)
        return np.bincount(row_indices, self.log_ratios[transitions], len(values))

    def spans(
        self, texts: pa.Array, with_names: bool = True
    ) -> list[list[tuple[str, int, int]]]:
        """Return the secret spans in each text, as described in ``find_secrets``.

        Args:
            with_names: Whether an assignment's span starts at its name rather than its value.
        """
        spans_by_row: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in enumerate(RULES.values()):
            for row, match in _iter_matches(texts, pattern):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    spans_by_row[row].append(
                        (match.start() if with_names else start, kind, end)
                    )
        for row, candidates in self._random_runs(texts).items():
            spans_by_row[row] += [
                (a, len(RULES), b)
                for a, b in _filter_uncovered_spans(candidates, spans_by_row[row])
            ]
        return [
            [(_KINDS[kind], a, b) for a, kind, b in sorted(spans)]
            for spans in spans_by_row
        ]

    def _random_runs(self, texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
        candidates = list(
            _iter_matches(texts, f"([{_KEY_CHARACTERS}]{{{self.min_length},}})=?=?")
        )
        scores = self.evidence(
            pa.array([match[1] for _, match in candidates], pa.large_string())
        )
        spans_by_row: dict[int, list[tuple[int, int]]] = {}
        for (row, match), score in zip(candidates, scores):
            threshold = max(self.min_bits, self.min_bits_per_character * len(match[1]))
            if score >= threshold and _is_candidate_key(match[1]):
                spans_by_row.setdefault(row, []).append(match.span())
        return spans_by_row


def _is_candidate_key(value: str) -> bool:
    """Return whether ``value`` contains a letter and enough distinct characters.

    This excludes random-looking amounts and phone numbers, and placeholders such as ``xxxx``.
    """
    return (
        re.search("[A-Za-z]", value) is not None
        and len(set(value)) >= _MIN_DISTINCT_CHARACTERS
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs, prefiltering with Arrow so ``re`` scans only matching texts."""
    regex = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in regex.finditer(texts[row].as_py()):
            yield row, match


def _filter_uncovered_spans(
    candidates: Iterable[tuple[int, int]], known_spans: Iterable[tuple[int, int, int]]
) -> list[tuple[int, int]]:
    """Return the ``candidates`` that are not fully contained in any of ``known_spans``."""
    known_spans = sorted(known_spans)
    running_max_end = [0, *accumulate((end for _, _, end in known_spans), max)]
    return [
        (a, b)
        for a, b in candidates
        if running_max_end[bisect_left(known_spans, (a + 1,))] < b
    ]


def _encode_transitions(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded trigram ending at each character, and its row index."""
    data, offsets = to_byte_buffers(values)
    symbols = _BYTE_TO_SYMBOL[data]
    row_indices = offsets_to_run_ids(offsets)
    positions = np.arange(len(data)) - offsets[row_indices]
    prev2 = np.roll(symbols, 2) * (positions >= 2)
    prev1 = np.roll(symbols, 1) * (positions >= 1)
    return (prev2 * _NUM_SYMBOLS + prev1) * _NUM_SYMBOLS + symbols, row_indices


def fit_secret_model(samples_df: DataFrame) -> SecretModel:
    """Train both Markov models on all of ``samples_df``: ``value`` (string) and ``is_secret``.

    Rows with a null are dropped. If either class has no samples, the model detects nothing.
    """
    n_cells = 2 * _NUM_SYMBOLS**3

    def count_transitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in text_blocks(batches):
            transitions, row_indices = _encode_transitions(batch["text"])
            labels = batch["is_secret"].to_numpy()[row_indices]
            counts += np.bincount(
                labels * _NUM_SYMBOLS**3 + transitions, minlength=n_cells
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    labelled_df = samples_df.select(
        col("value").alias("text"), col("is_secret").cast("int")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        count_transitions, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), n_cells)
    identifier_counts, secret_counts = counts.reshape(
        2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS
    )
    if not (identifier_counts.any() and secret_counts.any()):
        return SecretModel(np.zeros(_NUM_SYMBOLS**3, np.float32))
    ratios = _interpolate_probabilities(secret_counts) / _interpolate_probabilities(
        identifier_counts
    )
    return SecretModel(np.log2(ratios).astype(np.float32).ravel())


def _interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(last axis | other axes), interpolated with the next lower-order model."""
    backoff_probs = (
        _interpolate_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    context_counts = counts.sum(axis=-1, keepdims=True)
    smoothed_probs = (counts + _NUM_SYMBOLS * backoff_probs) / (
        context_counts + _NUM_SYMBOLS
    )
    return (1 - _MIN_BACKOFF) * smoothed_probs + _MIN_BACKOFF * backoff_probs


def bootstrap_samples(docs: DataFrame, max_docs: int = 1_000) -> DataFrame:
    """Generate synthetic training samples from up to ``max_docs`` unlabelled documents.

    Each three-word phrase yields one identifier in a common naming style, and one random string:
    the phrase's digest encoded in a common key alphabet. Add your own samples with
    ``unionByName``.
    """
    phrases = regexp_extract_all(
        sanitize_text(), lit(r"\b[A-Za-z]++ [A-Za-z]++ [A-Za-z]++"), 0
    )
    sampled_df = bounded_sample(docs, "doc_id", max_docs)
    phrases_df = sampled_df.select(
        explode(transform(phrases, lower)).alias("words")
    ).distinct()

    words = col("words")
    phrase_hash = crc32("words")
    pascal_case = replace(initcap(words), lit(" "))
    identifiers = [
        *[replace(words, lit(" "), lit(sep)) for sep in ("", "_", "-", "/")],
        *[replace(upper(words), lit(" "), lit(sep)) for sep in ("", "_")],
        pascal_case,
        concat(left(words, lit(1)), substr(pascal_case, lit(2))),
        concat(pascal_case, phrase_hash % 257),
        concat_ws("_", split(words, " "), phrase_hash % 2_039),
    ]
    digest = sha2(words, 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    base36 = concat(
        *[conv(substring(digest, start, 15), 16, 36) for start in (1, 16, 31)]
    )
    secrets = [base64, translate(base64, "+/", "-_"), base62, base36, lower(base36)]
    secrets += [left(digest, lit(32)), upper(right(digest, lit(32)))]

    def choose_sample(variants: Sequence[Column], is_secret: bool) -> Column:
        value = get(array(*variants), (phrase_hash % len(variants)).cast("int"))
        return struct(value.alias("value"), lit(is_secret).alias("is_secret"))

    return phrases_df.select(
        inline(array(choose_sample(identifiers, False), choose_sample(secrets, True)))
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Scan each full ``text`` for secrets, without a shuffle.

    Returns:
        One row per input row, including duplicates, with only the ``keep`` columns and ``spans``:
        the ``kind``, ``start`` and exclusive ``end`` of each secret in code points, sorted by
        start and then by ``RULES`` order. A rule's span covers its entire match. Spans from
        different rules may overlap; the model adds only spans not contained in a rule's span.
        Null or empty texts have no spans.
    """
    schema = "spans array<struct<kind string, start long, end long>>"
    return map_texts(
        docs, lambda texts: [pa.array(model.spans(texts), _SPANS_TYPE)], schema, keep
    )


def mask_secrets(
    docs: DataFrame,
    model: SecretModel,
    keep: Sequence[str] = ("doc_id",),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Redact secrets. Like ``find_secrets``, but return a ``masked`` column instead of ``spans``.

    ``masked`` is the text with each span replaced by ``mask``, after merging overlapping spans, or
    null if the text has no secrets. The name in an assignment is preserved.
    """

    def mask_text(text: pa.Scalar, spans: Sequence[tuple[str, int, int]]) -> str | None:
        if not spans:
            return None
        content = text.as_py()
        unmasked_parts = []
        masked_end = 0
        for _, start, end in spans:
            if start >= masked_end:
                unmasked_parts.append(content[masked_end:start])
            masked_end = max(masked_end, end)
        return mask.join([*unmasked_parts, content[masked_end:]])

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(mask_text, texts, model.spans(texts, with_names=False)), pa.string()
            )
        ]

    return map_texts(docs, mask_batch, "masked string", keep)


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of the rule-based spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, fit_secret_model(bootstrap_samples(docs))).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES],
        sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(RANDOM)).cast("long").alias(f"n_{RANDOM}"),
    )
