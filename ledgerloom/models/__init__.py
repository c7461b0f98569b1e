"""Models trained on the ledger, each with an evaluation report."""
