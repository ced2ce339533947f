"""Reading tables and topics, lenient JSON decoding, JSON encoding for sinks."""
