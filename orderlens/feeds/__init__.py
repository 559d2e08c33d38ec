"""Change feeds: record validation, version resolution and change history."""
