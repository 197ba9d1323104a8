-- uses: usable_events
SELECT DISTINCT ON (line_id) * FROM usable_events ORDER BY posted_at DESC, event_id DESC
