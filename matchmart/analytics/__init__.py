"""Cross-club analytics: standings, form, players, change history and team ratings."""
