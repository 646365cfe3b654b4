"""Jobs that exchange data with external systems through files, message payloads and databases."""
