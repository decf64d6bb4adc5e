-- uses: latest_elements
SELECT id, (element ->> 'popularity')::BIGINT AS popularity, fetched_at FROM latest_elements WHERE kind = 'tracks'
