"""Reading and writing the tables, extracts, payloads and external sinks."""
