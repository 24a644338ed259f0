-- The counts by which quality_verdicts describes each text.
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT n, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM placed WINDOW text AS (PARTITION BY n ORDER BY place)
), repeated AS (
    SELECT n, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY n, run) > 1
), covered AS (
    SELECT n, count(DISTINCT place + step) AS covered FROM repeated, range(3) steps(step) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (n)
