"""Sources and sinks: input tables, CSV uploads, messages, output tables and hosted services."""
