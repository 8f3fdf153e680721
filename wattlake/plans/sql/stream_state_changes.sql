WITH {changes}
SELECT * FROM changes
