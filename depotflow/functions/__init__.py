"""Column functions: request payloads, time arithmetic and report formatting."""
