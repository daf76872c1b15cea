"""Sources and sinks: raw payload tables, landing, decoding, fetching and publishing."""
