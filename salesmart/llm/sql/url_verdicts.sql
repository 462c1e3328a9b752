WITH policy(site, start, verdict) AS (
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), longest AS (
    SELECT host, path,
           arg_max(site || start, length(site || start)) AS rule,
           arg_max(verdict, length(site || start)) AS verdict
    FROM addresses
    JOIN policy ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN longest USING (host, path)
