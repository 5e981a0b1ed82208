SELECT * EXCLUDE (day, sender_ok, receiver_ok, status_rank)
FROM staged
WHERE sender_ok AND receiver_ok
