"""Basketball games: totals, leaders, form, streaks, standings and the league report."""
