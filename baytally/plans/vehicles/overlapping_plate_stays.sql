-- uses: camera_stays
SELECT
    stay.plate, stay.canonical_site_id, stay.entry_timestamp, stay.exit_timestamp,
    count(*) AS open_elsewhere, max(other.exit_timestamp) AS latest_other_exit
FROM camera_stays AS stay
JOIN camera_stays AS other
    ON other.plate = stay.plate AND other.canonical_site_id <> stay.canonical_site_id
    AND other.entry_timestamp <= stay.entry_timestamp AND stay.entry_timestamp < other.exit_timestamp
GROUP BY ALL
