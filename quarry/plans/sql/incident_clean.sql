-- with: incidents
SELECT * FROM incidents
