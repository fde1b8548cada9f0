"""Where results go: segmented catalog tables, the keyed table, topics and row writers."""
