"""Sources and sinks: schema definitions, stored tables, interchange formats and the shared scratch folder."""
