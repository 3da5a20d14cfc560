-- uses: changes_apply_with_deletes
SELECT * FROM changes_apply_with_deletes
