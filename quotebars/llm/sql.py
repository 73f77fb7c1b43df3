"""DuckDB SQL equivalents of two corpus queries. Both read a `documents` view with unique ids."""

QUALITY_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words
), repeated_windows AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated_windows) GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line FROM texts)
), judged_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal)
              > greatest(3, 0.001 * count(DISTINCT content) OVER (PARTITION BY source)) AS frequent
    FROM lines
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (frequent) AS removed,
           sum(len(normal)) FILTER (frequent) AS removed_words
    FROM judged_lines WHERE len(normal) > 0 GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, coalesce(removed, 0) AS n_removed_lines,
           coalesce(removed_words, 0)::BIGINT AS n_removed_words, n_words - n_removed_words AS n_left,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_removed_words > 0 AND (n_left < 10 OR 100 * n_left < 30 * n_words) AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_words, depleted
FROM measured
"""

BACKOFF_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x09-\x0D -/:-@\[-`{-~]+') AS words FROM documents
), ngrams AS (
    SELECT doc_id, place, lag(word, 2) OVER in_text AS w1, lag(word) OVER in_text AS w2, word AS w3
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, doc_id) AS c1,
           count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3) - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, c1 = 0 AS unseen, least(place + 1, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
                WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text
                ELSE greatest(c1, 1) / c0 END AS share
    FROM counted WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(share) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (unseen) AS n_unknown, coalesce(sum(ln(share) + backoffs * ln(0.4)), 0) AS log_score,
       exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
