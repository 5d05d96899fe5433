"""Readers and writers at the edges: tables, topics, feed frames, Avro payloads."""
