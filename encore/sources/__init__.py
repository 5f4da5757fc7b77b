"""Reading delivered tables and raw JSON files into typed staging rows."""
