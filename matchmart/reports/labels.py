"""Default display labels, in Indonesian for the dashboard's users."""

# Season filter value that selects all seasons.
ALL_SEASONS = "Semua"

# Win, draw and loss.
RESULT_LABELS = {"W": "Menang", "D": "Seri", "L": "Kalah"}

# The columns of each exported sheet, mapped to their display headings.
HEADINGS = {
    "history": {
        "full_date": "Tanggal",
        "competition": "Kompetisi",
        "home_team": "Kandang",
        "score": "Skor",
        "away_team": "Tandang",
        "result": "Hasil",
    },
    "players": {
        "full_name": "Nama",
        "position": "Posisi",
        "matches_played": "Main",
        "minutes": "Menit",
        "goals": "Gol",
        "assists": "Assist",
        "shots": "Tembakan",
        "yellow_cards": "Kartu Kuning",
        "red_cards": "Kartu Merah",
        "avg_rating": "Rating Rata-rata",
    },
    "keepers": {
        "full_name": "Nama",
        "matches_played": "Main",
        "total_saves": "Saves",
        "goals_conceded": "Gol Kebobolan",
        "clean_sheets": "Clean Sheet",
    },
}
