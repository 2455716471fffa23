SELECT *, 'app' AS _source_system
FROM (
    SELECT event_id, ts, user_id,
           upper(nullif(trim(event_type, ' '), '')) AS event_type,
           try_cast(value::VARCHAR AS DECIMAL(18, 2)) AS value,
           CASE WHEN trim(props, ' ') <> '' THEN props END AS props
    FROM events
)
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ts DESC, user_id DESC, event_type DESC, value DESC, props DESC
) = 1
