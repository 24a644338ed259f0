-- The exact add-one scores that language_scores gives beside those of its n-gram model. A space stands for the end.
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(checksum % 7 = 2, false) AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM (
        -- CRC-32 of the id's digits: each byte is followed by eight shifts, for which -1 stands.
        SELECT *, xor(list_reduce(
            flatten([[ascii(digit)::BIGINT, -1, -1, -1, -1, -1, -1, -1, -1] FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, step: CASE WHEN step < 0 THEN xor(crc >> 1, (crc & 1) * 3988292384) ELSE xor(crc, step) END,
            4294967295), 4294967295) AS checksum
        FROM documents
    )
), tokens AS (
    SELECT n, doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY n, doc_id, held_out, train_tokens
