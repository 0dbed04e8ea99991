"""Sources and sinks: topics, log folders and tables, for batch and streaming reads."""
