"""Quality checks on landed feeds: missing or malformed data, duplicates, orphans, schema drift."""
