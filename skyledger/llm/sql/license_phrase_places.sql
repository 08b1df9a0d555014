WITH places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS one,
           unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM document_words
), phrases AS (
    SELECT doc_id, place,
           CASE WHEN one = 'cc' AND two = 'by' THEN 'cc-by'
                WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl'
                WHEN one = 'all' AND two = 'rights' AND three = 'reserved' THEN 'reserved' END AS label
    FROM places
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM document_words)
LEFT JOIN (SELECT * FROM phrases WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
