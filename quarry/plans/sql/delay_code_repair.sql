-- with: incidents
SELECT code_id, code, description FROM codes ORDER BY code_id
