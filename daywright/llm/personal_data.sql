-- The four kinds that are always reported. On texts without other kinds, these are all spans.
WITH kinds (kind_order, kind, pattern) AS (
    VALUES
        (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
        (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
        (3, 'card', '[0-9]([\x20-]?[0-9])+'),
        (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
),
pieces AS (
    SELECT
        doc_id,
        kind_order,
        kind,
        unnest(matches) AS found,
        unnest(string_split_regex(text, pattern)) AS gap,
        generate_subscripts(matches, 1) AS number
    FROM (SELECT *, regexp_extract_all(text, pattern) AS matches FROM documents, kinds)
),
placed AS (
    SELECT
        *,
        sum(length(gap || found)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS span_end,
        regexp_replace(found, '[^0-9]', '', 'g') AS digits
    FROM pieces
    WHERE found IS NOT NULL
),
confirmed AS (
    SELECT *, concat_ws(':', kind, span_end - length(found), span_end) AS span
    FROM placed
    WHERE CASE kind
        WHEN 'ip' THEN list_max([try_cast(part AS DOUBLE) FOR part IN split(found, '.')]) <= 255
        WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
        WHEN 'card' THEN length(digits) BETWEEN 13 AND 19 AND list_sum([
            if(n % 2 = 1, digits[-n], '0246813579'[digits[-n]::INT + 1])::INT
            FOR n IN generate_series(1, length(digits))
        ]) % 10 = 0
        ELSE true
    END
)
SELECT
    doc_id,
    count(*) FILTER (kind = 'email') AS n_email,
    count(*) FILTER (kind = 'ip') AS n_ip,
    count(*) FILTER (kind = 'card') AS n_card,
    count(*) FILTER (kind = 'phone') AS n_phone,
    sha256(coalesce(string_agg(span, ',' ORDER BY kind_order, number), '')) AS base_sha256,
    coalesce(string_agg(span, ',' ORDER BY kind_order, number), '') AS spans
FROM documents LEFT JOIN confirmed USING (doc_id)
GROUP BY doc_id
