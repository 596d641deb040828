SELECT * FROM pending_entries
