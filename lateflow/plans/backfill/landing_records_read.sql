SELECT file_path, record_no, ${order_columns} FROM (${landing_records})
