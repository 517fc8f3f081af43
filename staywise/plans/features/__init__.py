"""Per-stay features. Events are aggregated to one row per stay or admission before joining."""
