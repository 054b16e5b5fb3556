"""DuckDB SQL equivalent of ``lm_scoring_query``, excluding the trigram score."""

from string import ascii_lowercase, ascii_uppercase

# DuckDB has no built-in CRC-32, so compute it bit by bit over the digits of the ID.
_CRC32_OF_ID = """xor(4294967295, list_reduce(
    flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
    4294967295))"""

ADD_ONE_UNIGRAM_SCORES = rf"""
    WITH texts AS MATERIALIZED (
        SELECT doc_id, {_CRC32_OF_ID} % 7 = 2 AS held_out,
               translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
        FROM documents),
    tokens AS MATERIALIZED (
        SELECT doc_id, held_out,
               unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), 'END')) AS token
        FROM texts),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, n AS train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL
"""
