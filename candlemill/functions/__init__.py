"""Column expressions for parsing strings, CSV and JSON, validating price bars and deriving trading signals."""
