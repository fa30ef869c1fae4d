SELECT revision_id, min(requested_at) AS published_at FROM change_sets WHERE change_set_id <> '' GROUP BY revision_id
