WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), bytes AS (
    SELECT doc_id, place, substr(digits, 2 * place + 1, 2) AS byte,
        if(place + 200 <= n_bytes, md5_number(substr(digits, 2 * place + 1, 400)), NULL) AS string
    FROM (SELECT *, unnest(range(n_bytes)) AS place FROM texts)
), starts AS (
    SELECT *, count(string) OVER (PARTITION BY string) > 1 AS repeats FROM bytes
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM starts
), totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed, count(*) FILTER (removed AND NOT follows) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows FROM marked)
    GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts
LEFT JOIN totals USING (doc_id)
