"""Data sources and sinks: tables, the store, the upstream feed and exports."""
