-- The staged fields, each written as name:type[:role[:parent table]].
SELECT
    table_name || '.csv' AS file_name,
    len(specs) AS field_count,
    place,
    split_part(spec, ':', 1) AS column_name,
    split_part(spec, ':', 2) AS type,
    split_part(spec, ':', 3) AS role,
    nullif(split_part(spec, ':', 4), '') || '.csv' AS parent_file
FROM (
    SELECT *, unnest(specs) AS spec, generate_subscripts(specs, 1) AS place
    FROM (VALUES
        ('dim_team', [
            'team_id:id:key', 'team_name:text100:required', 'league:text100', 'founded_year:int',
            'logo_url:text']),
        ('dim_venue', ['venue_id:id:key', 'venue_name:text150', 'city:text100', 'capacity:int']),
        ('dim_date', [
            'full_date:date:key', 'season:text20', 'matchweek:int', 'day_of_week:text15',
            'month:int', 'year:int']),
        ('dim_player', [
            'player_id:id:key', 'team_id:id::dim_team', 'full_name:text150:required',
            'position:text50', 'nationality:text100', 'birth_date:date', 'height_cm:int',
            'weight_kg:int']),
        ('fact_match', [
            'match_id:id:key', 'full_date:date', 'venue_id:id::dim_venue',
            'home_team_id:id::dim_team', 'away_team_id:id::dim_team', 'competition:text100',
            'home_goals:int', 'away_goals:int', 'result:text1', 'possession_pct:percentage',
            'status:text']),
        ('fact_player_stat', [
            'match_id:id:key:fact_match', 'player_id:id:key:dim_player', 'team_id:id::dim_team',
            'minutes_played:int', 'goals:int', 'assists:int', 'shots_total:int',
            'shots_on_target:int', 'passes_total:int', 'passes_accuracy:percentage', 'tackles:int',
            'yellow_cards:int', 'red_cards:int', 'rating:rating']),
        ('fact_gk_stat', [
            'match_id:id:key:fact_match', 'player_id:id:key:dim_player', 'minutes_played:int',
            'saves:int', 'goals_conceded:int', 'clean_sheet:boolean'])
    ) AS tables (table_name, specs)
)
