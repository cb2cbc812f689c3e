"""Sources and sinks: declared schemas, table readers, raw decoders, publishing."""
