"""Basketball player history: the retirement ledger, status and contract histories, and rosters."""
