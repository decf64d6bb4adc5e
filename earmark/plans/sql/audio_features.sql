-- uses: latest_elements
SELECT id,
    (element ->> 'key')::BIGINT AS key,
    (element ->> 'mode')::BIGINT AS mode,
    (element ->> 'time_signature')::BIGINT AS time_signature,
    (element ->> 'tempo')::DOUBLE AS tempo,
    (element ->> 'acousticness')::DOUBLE AS acousticness,
    (element ->> 'danceability')::DOUBLE AS danceability,
    (element ->> 'energy')::DOUBLE AS energy,
    (element ->> 'instrumentalness')::DOUBLE AS instrumentalness,
    (element ->> 'liveness')::DOUBLE AS liveness,
    (element ->> 'loudness')::DOUBLE AS loudness,
    (element ->> 'speechiness')::DOUBLE AS speechiness,
    (element ->> 'valence')::DOUBLE AS valence
FROM latest_elements
WHERE kind = 'features'
