-- uses: current_sources
WITH RECURSIVE urls AS (
    SELECT DISTINCT dataset_name, url FROM current_sources WHERE contains(url, '://')
), reach (dataset_name, member) AS (
    SELECT dataset_name, dataset_name FROM current_sources
    UNION
    SELECT reach.dataset_name, b.dataset_name
    FROM reach JOIN urls a ON a.dataset_name = reach.member JOIN urls b ON b.url = a.url
)
SELECT reach.dataset_name, min(member) AS group_name, count(DISTINCT member) AS n_datasets,
       count(DISTINCT url) AS n_urls
FROM reach LEFT JOIN urls ON urls.dataset_name = reach.member
GROUP BY reach.dataset_name
