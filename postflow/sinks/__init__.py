"""Writers: topic archives and broker topics, lake tables, search bulk loads, console."""
