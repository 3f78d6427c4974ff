"""DuckDB SQL for the corpus queries that can be expressed entirely in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

INFILL_EXAMPLES = r"""
WITH counted AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           len(units) AS n,
           [('0x' || sha256('42:' || doc_id)[i : i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT doc_id, body, n, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(units[1 : cuts[1]], ''), '') AS head,
           coalesce(array_to_string(units[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(units[cuts[2] + 1 : n], ''), '') AS tail,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM counted
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""

# DuckDB has no CRC-32 function, so it is computed bitwise; 3988292384 is the reversed polynomial.
IMPORTANCE_RANKS = r"""
WITH words AS (
    SELECT is_target, doc_id,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT false AS is_target, doc_id, text FROM documents
          UNION ALL SELECT true, NULL, text FROM benchmark)
), hashed AS (
    SELECT word,
           flatten([[('0x' || pair)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                    FOR pair IN regexp_extract_all(hex(word), '..')]) AS steps,
           list_reduce(steps,
                       lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384),
                       4294967295) AS remainder
    FROM (SELECT DISTINCT word FROM words)
), features AS (
    SELECT is_target, doc_id, xor(remainder, 4294967295) % 10000 AS bucket
    FROM words JOIN hashed USING (word)
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
           (('0x' || sha256('2024:' || doc_id)[1 : 8])::BIGINT + 0.5) / 4294967296 AS uniform
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scores AS (
    SELECT *, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score,
           n_features >= 20 AS takes_part
    FROM weights
), places AS (
    SELECT *, row_number() OVER (ORDER BY takes_part DESC, score DESC, doc_id) AS place,
           10 * count_if(takes_part) OVER () // 100 AS n_drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= n_drawn THEN place END AS rank
FROM places
"""
