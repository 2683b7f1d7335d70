-- with: subscribers
SELECT * FROM subs
