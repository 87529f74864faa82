((epoch_us(date_trunc('second', ingest_ts)) - epoch_us(date_trunc('second', event_ts))) / 60e6)
