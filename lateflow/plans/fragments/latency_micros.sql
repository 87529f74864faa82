(epoch_us(ingest_ts) - epoch_us(event_ts))
