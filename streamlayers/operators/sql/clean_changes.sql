SELECT * FROM change_rows WHERE fault IS NULL
