WITH {readings}, {energy}
SELECT * FROM energy
