"""Sources: stored tables, API payloads, JSON array files and web APIs."""
