"""Input table schemas and readers, and the parser for downloaded exports."""
