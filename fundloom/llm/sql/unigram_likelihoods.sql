-- The word-unigram baseline of the language-model scores. A space, which is no word, stands for the end.
WITH tokens AS MATERIALIZED (
    SELECT doc_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 5 = 1, false) AS held_out,
        translate(unnest(list_append(words, ' ')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM document_words
), counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS total, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, total AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (total + 0.5 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_no, doc_id, held_out, total
