"""Raw line readers, parsers and table storage."""
