"""Sources: document collections and raw JSON Lines exports, read with explicit schemas."""
