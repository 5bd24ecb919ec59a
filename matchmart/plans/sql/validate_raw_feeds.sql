SELECT feed, ord, rule, club_id, run_id, count(*)::INT AS faults FROM feed_faults GROUP BY ALL
