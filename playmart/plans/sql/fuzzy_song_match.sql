WITH sought AS (
    SELECT artist, song, count(*) AS event_rows,
           regexp_replace(trim(lower(nfc_normalize(artist)), ' '), ' +', ' ', 'g') AS performer,
           regexp_replace(trim(lower(nfc_normalize(song)), ' '), ' +', ' ', 'g') AS a
    FROM log_events ANTI JOIN song_records ON song = title AND artist = artist_name
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY artist, song
), offered AS (
    SELECT song_id, regexp_replace(trim(lower(nfc_normalize(artist_name)), ' '), ' +', ' ', 'g') AS performer,
           regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g') AS b
    FROM song_records WHERE song_id IS NOT NULL AND title IS NOT NULL
), spelt AS (
    SELECT *, regexp_extract_all(a, '(?s).') AS xs, regexp_extract_all(b, '(?s).') AS ys
    FROM sought JOIN offered USING (performer)
), measured AS (
    -- DuckDB measures bytes, so each pair is respelt with one byte per code point.
    SELECT *, levenshtein(
        coalesce(array_to_string([chr(list_position(list_sort(list_distinct(xs || ys)), x)) FOR x IN xs], ''), ''),
        coalesce(array_to_string([chr(list_position(list_sort(list_distinct(xs || ys)), y)) FOR y IN ys], ''), '')
    )::INT AS distance
    FROM spelt
)
SELECT artist, song, song_id, distance, event_rows FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id) = 1
