"""Reference DuckDB SQL for the corpus queries that SQL can express, written without hashes or indexes."""

from __future__ import annotations

import string

from faultcast.llm.queries import URL_RULES

_SPACE = r"\x20\x09-\x0D"
_NGRAM_SIZES = (3, 5, 7, 10)

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url FROM pages
),
urls AS (
    SELECT page_id, translate(url.host, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host, url.path
    FROM parts
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(rules.host) DESC) = 1
"""


def _sql_per_ngram_size(template: str) -> str:
    return ", ".join(template.format(n=n) for n in _NGRAM_SIZES)


def _ngram_sql(n: int) -> str:
    return (
        " || ' ' || ".join(f"lead(word, {offset}) OVER in_order" for offset in range(n))
        + f" AS gram_{n}"
    )


QUALITY_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^{_SPACE}]+') AS words FROM documents
),
grams AS (
    SELECT *, {", ".join(map(_ngram_sql, _NGRAM_SIZES))}
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (
    SELECT *, {_sql_per_ngram_size("count(gram_{n}) OVER (PARTITION BY doc_id, gram_{n}) > 1 AS twin_{n}")} FROM grams
),
covered AS (
    SELECT doc_id, word, {_sql_per_ngram_size("bool_or(twin_{n}) OVER (by_place ROWS {n} - 1 PRECEDING) AS covered_{n}")}
    FROM twins
    WINDOW by_place AS (PARTITION BY doc_id ORDER BY place)
),
of_words AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(covered_3) AS repeat_words,
        {_sql_per_ngram_size("sum(length(word)) FILTER (covered_{n}) AS chars_{n}")}
    FROM covered GROUP BY doc_id
),
lines AS (
    SELECT doc_id, length(regexp_replace(line, '[{_SPACE}]', '', 'g')) AS line_chars, count(*) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    GROUP BY doc_id, line
),
of_lines AS (
    SELECT doc_id, sum(n) AS all_lines, sum(n - 1) AS dup_lines, sum((n - 1) * line_chars) AS dup_chars
    FROM lines WHERE line_chars > 0 GROUP BY doc_id
),
counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(dup_lines, 0)::BIGINT AS n_dup_lines, coalesce(repeat_words, 0)::BIGINT AS n_repeat_words,
        coalesce(all_lines, 0)::BIGINT AS n_lines, coalesce(dup_chars, 0)::BIGINT AS dup_line_chars,
        {_sql_per_ngram_size("coalesce(chars_{n}, 0)::BIGINT AS dup_{n}gram_chars")},
        concat_ws(
            ',',
            IF(n_words < 50, 'too_short', NULL),
            IF(100 * n_repeat_words > 50 * n_words, 'repeated_words', NULL),
            IF(100 * n_symbols > 10 * n_words, 'symbols', NULL),
            IF(100 * dup_line_chars > 20 * word_chars, 'repeated_lines', NULL),
            IF(100 * dup_5gram_chars > 30 * word_chars, 'repeated_5grams', NULL),
            IF(100 * dup_7gram_chars > 26 * word_chars, 'repeated_7grams', NULL),
            IF(100 * dup_10gram_chars > 20 * word_chars, 'repeated_10grams', NULL)
        ) AS failed_rules
    FROM texts LEFT JOIN of_words USING (doc_id) LEFT JOIN of_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept,
    n_lines, dup_line_chars, dup_5gram_chars, dup_7gram_chars, dup_10gram_chars, failed_rules
FROM counted
"""
