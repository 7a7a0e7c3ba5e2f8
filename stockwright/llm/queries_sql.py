"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

PAGE_SITE_RULES = f"""
    WITH rules(site, prefix) AS (
        VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
    ),
    parts AS (
        SELECT page_id, regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(url, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host
        FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)
    )
    SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY ALL
"""
