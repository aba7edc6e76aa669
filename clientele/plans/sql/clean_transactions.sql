WITH {clean}
SELECT * FROM clean
