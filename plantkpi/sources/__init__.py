"""Data sources and sinks: the landing zone, warehouse tables and shared scratch storage."""
