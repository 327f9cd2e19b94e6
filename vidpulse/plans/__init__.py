"""Jobs that read and write tables: refreshes, chains, rebuilds and replays."""
