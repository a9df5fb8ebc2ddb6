SELECT seq, mid, day, claimed, is_new, repaired_value AS value FROM valid_records
