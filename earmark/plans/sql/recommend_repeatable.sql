-- uses: pool_upsert, pool_zscores, user_library
WITH RECURSIVE vectors AS (
    SELECT id, [
        popularity, key, time_signature, tempo, acousticness, danceability, energy, instrumentalness, liveness,
        loudness, speechiness, valence
    ] AS vector
    FROM pool_zscores
),
training AS (SELECT user_id, id, count(*) AS weight, vector FROM user_library JOIN vectors USING (id) GROUP BY ALL),
counts AS (
    SELECT user_id, least(ceil(count(*) / 10), count(DISTINCT vector)) AS k
    FROM user_library
    LEFT JOIN vectors USING (id)
    GROUP BY user_id
),
starts AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY md5(id), id) - 1)::INT AS cluster,
        vector AS centroid
    FROM training
    JOIN counts USING (user_id)
    QUALIFY cluster < k
),
moves AS (
    SELECT 0 AS iteration, user_id, cluster, centroid, 0::BIGINT AS tracks, 0::BIGINT AS weight FROM starts
    UNION ALL
    SELECT iteration + 1, user_id, cluster, list(mean ORDER BY slot), any_value(tracks), any_value(weight)
    FROM (
        SELECT iteration, user_id, cluster, slot, sum(weight * vector[slot]) / sum(weight) AS mean,
            count(*) AS tracks, sum(weight) AS weight
        FROM (
            SELECT iteration, t.*,
                min({'distance': list_distance(vector, centroid), 'cluster': cluster}).cluster AS cluster
            FROM training t
            JOIN moves USING (user_id)
            WHERE iteration < 20
            GROUP BY ALL
        ), range(1, 13) AS slots (slot)
        GROUP BY ALL
    )
    GROUP BY ALL
),
assigned AS (
    SELECT user_id, id, min({'distance': CASE WHEN gap < 1e-9 THEN 0 ELSE gap END, 'cluster': cluster}) AS best
    FROM (
        SELECT user_id, id, cluster, list_distance(vector, centroid) AS gap
        FROM (FROM vectors JOIN pool_upsert USING (id) WHERE in_catalog), (FROM moves WHERE iteration = 20)
    )
    GROUP BY ALL
)
SELECT user_id, best.cluster,
    row_number() OVER (PARTITION BY user_id, best.cluster ORDER BY best.distance, id)::INT AS rank, id, best.distance
FROM assigned
ANTI JOIN user_library USING (user_id, id)
QUALIFY rank <= 2
