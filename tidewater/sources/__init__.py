"""Sources and sinks: landed API responses, envelope parsing, raw landing, table writes."""
