"""Reading landed tables, service envelopes, backfill plans and table sinks."""
