WITH messages AS (${decoded_messages}), counted AS (FROM messages)
${closed_windows}
