"""Models trained on historical data: retirement, next quality class, home wins and playing styles."""
