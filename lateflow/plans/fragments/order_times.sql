list_transform([event_time], ${time_text_reader})[1] AS event_ts,
list_transform([ingest_time], ${time_text_reader})[1] AS ingest_ts
