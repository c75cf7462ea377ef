"""Sources: landed tables, topic messages, feed pages and TSV archives."""
