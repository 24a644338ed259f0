"""PII detection and masking, using regex patterns and a trained tagger for the cases they miss."""
