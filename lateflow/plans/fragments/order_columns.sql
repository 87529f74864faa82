order_id, customer_id, product, amount, city, status, event_time, ingest_time, is_late, event_ts, ingest_ts
