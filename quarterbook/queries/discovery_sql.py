"""DuckDB reference SQL for the queries in ``quarterbook.queries.discovery``."""

from quarterbook.queries.common_sql import quarter_from_path, year_from_path

_QUOTED = """"[^"]*"|''[^'']*''"""
_ANCHOR = rf"""(?is)<a(?:\s(?:[^>"'']|{_QUOTED})*?)??\shref\s*=\s*({_QUOTED}|[^\s>]*)"""

LISTING_LINKS = rf"""
WITH pages AS (
    SELECT url, regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?(-->|$)', ' ', 'g'), '{_ANCHOR}', 1) AS found
    FROM listing_pages),
written AS (
    SELECT url, generate_subscripts(found, 1)::INTEGER AS link_no, unnest(found) AS raw FROM pages),
links AS (
    SELECT url, link_no, replace(if(raw[1] IN ('"', ''''), raw[2:-2], raw), '&amp;', '&') AS href
    FROM written)
SELECT *, regexp_full_match(href, '[0-9]+/') AS is_year, ends_with(href, '.zip') AS is_archive,
       ends_with(href, '/') AND href <> '../' AND NOT starts_with(href, '/') AS is_subfolder,
       link_no IS NOT DISTINCT FROM
           min(link_no) FILTER (WHERE ends_with(lower(href), '.csv')) OVER (PARTITION BY url)
           AS is_first_csv
FROM links
"""

CRAWL_LISTING_TREE = f"""
WITH RECURSIVE links AS ({LISTING_LINKS}),
walks(origin, url, hops) AS (
    SELECT url, url, 0 FROM listing_pages
    UNION
    SELECT origin, url || href, hops + 1 FROM walks JOIN links USING (url) WHERE is_subfolder),
reached AS (
    SELECT url, min(hops) AS depth FROM walks WHERE ends_with(origin, '/balancetes/') GROUP BY url),
archives AS (
    SELECT origin AS url, count(DISTINCT href) FILTER (WHERE hops = 0) AS own,
           count(DISTINCT walks.url || href) AS below
    FROM walks JOIN links USING (url) WHERE is_archive GROUP BY origin)
SELECT r.url, depth,
       CASE WHEN p.url IS NULL THEN 'missing'
            WHEN html IS NULL THEN 'failed' ELSE 'ok' END AS status,
       coalesce(own, 0) AS own_archives, coalesce(below, 0) AS all_archives
FROM reached r LEFT JOIN listing_pages p ON p.url = r.url LEFT JOIN archives a ON a.url = r.url
"""

PUBLISHED_ARCHIVES = f"""
WITH RECURSIVE links AS ({LISTING_LINKS}),
folders(url, folder_year) AS (
    SELECT url || href, TRY_CAST(href[:-2] AS INTEGER) FROM links
    WHERE is_year AND ends_with(url, '/balancetes/')
    UNION
    SELECT url || href, folder_year FROM folders JOIN links USING (url) WHERE is_subfolder),
candidates AS (
    SELECT url || href AS target, folder_year FROM folders JOIN links USING (url) WHERE is_archive)
SELECT DISTINCT target AS url, folder_year AS ano, {quarter_from_path("target")} AS trimestre
FROM candidates
WHERE coalesce({year_from_path("target")}, folder_year) = folder_year AND trimestre IS NOT NULL
"""

DISCOVER_LATEST_ARCHIVES = f"""
SELECT * FROM ({PUBLISHED_ARCHIVES})
QUALIFY dense_rank() OVER (ORDER BY ano DESC, trimestre DESC) <= 3
"""

DISCOVER_REGISTRY_RELEASES = f"""
SELECT p.url,
       CASE WHEN html IS NULL THEN 'failed'
            WHEN href IS NULL THEN 'no_release' ELSE 'ok' END AS status,
       p.url || href AS release_url
FROM listing_pages p LEFT JOIN ({LISTING_LINKS}) l ON l.url = p.url AND is_first_csv
WHERE ends_with(p.url, '/cadastro/')
"""

_DATED_MANIFEST = f"""
SELECT *, coalesce({year_from_path("file_path")}, folder_year) AS ano,
       {quarter_from_path("file_path")} AS trimestre
FROM file_manifest
"""

FILE_PERIOD = f"SELECT file_path, ano, trimestre FROM ({_DATED_MANIFEST})"

_FILES_WITH_VALID_PERIOD = (
    f"{FILE_PERIOD} WHERE trimestre IS NOT NULL AND ano = folder_year"
)

FILES_PER_PERIOD = f"""
SELECT ano, trimestre, count(*) AS file_count, list(file_path ORDER BY file_path) AS files
FROM ({_FILES_WITH_VALID_PERIOD}) GROUP BY ALL
"""

LATEST_PERIODS = f"""
SELECT *, (dense_rank() OVER (ORDER BY ano DESC, trimestre DESC))::INTEGER AS period_rank
FROM ({_FILES_WITH_VALID_PERIOD}) QUALIFY period_rank <= 3
"""
