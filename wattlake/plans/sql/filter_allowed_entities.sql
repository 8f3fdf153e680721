WITH {changes}
SELECT * FROM allowed
