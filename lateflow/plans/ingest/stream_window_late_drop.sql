WITH messages AS (${delivered_messages}),
counted AS (FROM messages WHERE watermark IS NULL OR time_bucket(INTERVAL 2 MINUTE, event_ts) + INTERVAL 2 MINUTE > watermark)
${closed_windows}
