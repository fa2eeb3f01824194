"""Parse landed HTTP responses into typed streams. HTTP requests are made outside Spark."""
