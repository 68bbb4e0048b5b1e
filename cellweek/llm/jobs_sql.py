"""DuckDB queries for the corpus jobs that can be expressed in SQL. They assume doc_id is unique."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), phrases AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER onward, lead(word, 2) OVER onward] AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, sum(n) AS n_lines, sum(n - 1) AS n_dup_lines, sum((n - 1) * size) AS n_dup_line_words,
           sum(n) FILTER (NOT regexp_matches(line, '[.!?"”»。！？][\x20\x09-\x0D]*$')) AS n_unfinished
    FROM (
        SELECT doc_id, line, count(*) AS n, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts) GROUP BY doc_id, line
    )
    WHERE size > 0 GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           length(regexp_replace(body, '\PL', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(body, '\p{Nd}')) AS n_digits,
           coalesce(COLUMNS('n_repeat_words|n_lines|n_dup_line|n_unfinished'), 0)::BIGINT
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
), judged AS (
    SELECT *, [
        n_words < 50, 2 * n_repeat_words > n_words, word_chars NOT BETWEEN 3 * n_words AND 12 * n_words,
        10 * n_symbols > n_words, 5 * n_letters < 3 * word_chars, 2 * n_capitals > n_letters,
        10 * n_dup_line_words > 3 * n_words, 10 * n_dup_lines > 3 * n_lines, 2 * n_unfinished > n_lines,
        20 * n_digits > 3 * word_chars
    ] AS fails
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       fails[1] OR fails[2] AS base_failed, NOT list_bool_or(fails[:7]) AS kept, 2 AS policy_version,
       list_sum([fails[place + 1]::BIGINT << place FOR place IN range(10)])::BIGINT AS failure_bits,
       coalesce(array_to_string([rule FOR rule, place IN [
           'too_short', 'repeated_phrases', 'odd_word_length', 'many_symbols', 'few_letters', 'shouting',
           'mostly_repeated_lines'
       ] IF fails[place]], ','), '') AS failed_rules
FROM judged
"""

REPEATED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place,
           line || chr(10) || lead(line, 1) OVER onward || chr(10) || lead(line, 2) OVER onward AS passage
    FROM lines WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT DISTINCT doc_id, place + step AS place
    FROM (
        FROM windows WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
    ), range(3) AS steps(step)
), runs AS (
    SELECT doc_id, min(place) AS first_line, count(*) AS size
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM covered)
    GROUP BY doc_id, run
), removed AS (
    SELECT doc_id, sum(size)::BIGINT AS n_lines,
           string_agg(first_line || ':' || (first_line + size), ',' ORDER BY first_line) AS spans
    FROM runs GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
       coalesce(n_lines, 0) AS n_removed_lines, coalesce(spans, '') AS removed_spans
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN removed USING (doc_id)
"""
