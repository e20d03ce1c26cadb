"""The taxi-trip build: feed preparation, bronze checks, star schema, gold tables, reports."""
