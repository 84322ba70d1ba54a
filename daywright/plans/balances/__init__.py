"""Jobs that report on account balances."""
