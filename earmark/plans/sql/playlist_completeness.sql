-- uses: landed_pages
SELECT playlist_id, total, len(range(0, greatest(total, 1), 100)) AS pages_expected,
    count(*) FILTER (expected) AS pages_found, (sum(entries) FILTER (expected))::BIGINT AS entries,
    count(*) FILTER (NOT expected) AS stale_pages, coalesce(sum(entries) FILTER (expected) = total, false) AS complete
FROM landed_pages
GROUP BY playlist_id, total
