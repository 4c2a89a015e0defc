"""The audit's checks as DataFrame-to-DataFrame operators."""
