FROM unnest([
    'popularity', 'key', 'mode', 'time_signature', 'tempo', 'acousticness', 'danceability', 'energy',
    'instrumentalness', 'liveness', 'loudness', 'speechiness', 'valence'
]) WITH ORDINALITY AS names (feature, slot)
