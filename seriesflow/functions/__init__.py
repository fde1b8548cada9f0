"""Column functions: the Avro codec, vector and key text, timestamp reading."""
