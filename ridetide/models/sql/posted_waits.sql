-- The rows in which a running ride posts a wait.
SELECT * FROM {{timed_waits}} WHERE status = 'OPERATING' AND standby_wait IS NOT NULL
