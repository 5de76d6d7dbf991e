WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(said, domain, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), judged AS (
    SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule,
           arg_max(said, length(domain || start)) AS said,
           [pattern FOR pattern IN ['*casino*', '*.bet', '*-bets.*', '*porn*', '*.xxx', '*.adult-*', '*viagra*',
                                    '*-pills.*', '*.spam-*', '*.ads.*', '*.ads-*'] IF ('.' || host) GLOB pattern][1] AS unwanted
    FROM urls LEFT JOIN sites ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    GROUP BY page_id, host, path
)
SELECT page_id, host, path, rule, coalesce(said, if(unwanted IS NULL, 'allow', 'block')) AS verdict,
       coalesce(rule, unwanted) AS decided_by
FROM judged
