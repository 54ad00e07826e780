"""Scans and sinks: typed reads of the service's tables and versioned writes."""
