SELECT ord, column_name, club_id, run_id, file_name, typed::BIGINT AS missing_id
FROM staged_fields AS child
WHERE fits AND parent_file IS NOT NULL AND typed IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM staged_records AS parent
    WHERE parent.fits AND parent.club_id = child.club_id AND parent.run_id <= child.run_id
        AND parent.file_name = child.parent_file AND parent.v[1] = child.typed
)
