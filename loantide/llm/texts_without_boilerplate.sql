-- Every text without the lines that are on at least 5 pages of its source and on more than 2 % of them.
WITH pages AS (
    SELECT doc_id, coalesce(source, '') AS host, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY coalesce(source, '')) AS host_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT doc_id, host, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM pages)
), boilerplate AS (
    SELECT host, bare, true AS dropped
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY host, bare, host_pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / host_pages > 0.02
), kept AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (dropped IS NULL), '') AS text,
           count(*) AS n_lines, count(dropped) AS n_dropped_lines
    FROM lines LEFT JOIN boilerplate USING (host, bare)
    GROUP BY doc_id
)
SELECT doc_id, source, kept.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN kept USING (doc_id)
