"""Shop ledger: stock and loyalty balances, constraint checks and sales reports."""
