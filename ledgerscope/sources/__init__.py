"""Ways in and out: the ledger, bank and upload tables, CSV uploads and the CSV report."""
