"""CSV and JSON column codecs built from native Spark expressions."""
