SELECT id, max(name) AS name FROM locations GROUP BY id
