"""Data sources and sinks: input tables, pages, CSV, temporary storage and persisted tables."""
