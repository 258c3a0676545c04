-- Stored metadata whose event id no stored event carries.
SELECT * FROM {{scheduled_metadata_history}} AS m
WHERE m.event_id NOT IN (
    SELECT event_id FROM {{scheduled_event_history}} AS e WHERE event_id IS NOT NULL
)
