"""Jobs that compose operators and manage their reads, writes and persisted state."""
