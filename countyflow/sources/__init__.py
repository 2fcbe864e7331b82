"""Sources and sinks: landed payloads, county API JSON, the code listing, HTML tables,
stored collections, JSON-lines exports, messages and generated county records."""
