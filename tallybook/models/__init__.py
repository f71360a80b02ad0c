"""Predictive models built on the ledger. Each trains only on data before a given cutoff date."""
