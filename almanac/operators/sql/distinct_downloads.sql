SELECT *, octet_length(content) AS size,
       coalesce(nullif(lower(regexp_extract(url, '://([^/:?#]*)', 1)), ''), 'unknown') AS host
FROM (SELECT DISTINCT * FROM downloads)
