-- What each of five filters removes at every step of each of their 120 orders, by source.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' ELSE '' END AS failed
    FROM texts
),
cells AS (
    SELECT part, failed, count(*) AS n_docs,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS n_good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS n_toxic
    FROM judged
    GROUP BY part, failed
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
fates AS (
    SELECT *, substr(filter_order, step, 1) AS letter, contains(failed, substr(filter_order, step, 1)) AS fails,
           translate(failed, substr(filter_order, 1, step - 1), '') = failed AS is_left
    FROM cells, steps
),
counts AS (
    SELECT part, filter_order, step, letter,
           sum(CASE WHEN is_left AND NOT fails THEN n_docs ELSE 0 END)::BIGINT AS kept,
           sum(CASE WHEN is_left AND fails THEN n_docs ELSE 0 END)::BIGINT AS removed,
           sum(CASE WHEN NOT is_left AND fails THEN n_docs ELSE 0 END)::BIGINT AS redundant,
           sum(CASE WHEN failed = letter THEN n_docs ELSE 0 END)::BIGINT AS unique_fails,
           sum(CASE WHEN is_left AND fails THEN n_good ELSE 0 END)::BIGINT AS good_lost,
           sum(CASE WHEN is_left AND fails THEN n_toxic ELSE 0 END)::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step, letter
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counts
